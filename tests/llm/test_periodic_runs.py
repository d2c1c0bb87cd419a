"""Periodic stretches against a search of every start and period, on words made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from courtline.llm import periodic_runs, words

SCHEMA = "doc_id long, text string, runs int, collapsed int, id string"


def plain_runs(found):
    runs = []
    numbers = np.unique(np.array(found, object), return_inverse=True)[1] if len(found) else np.zeros(0)
    for period in range(1, len(found) // 4 + 1):
        differs = np.flatnonzero(numbers[period:] != numbers[:-period])
        edges = np.concatenate([[-1], differs, [len(found) - period]])
        for i in np.flatnonzero(np.diff(edges) > 3 * period):
            before, after = int(edges[i]), int(edges[i + 1])
            begin, length = before + 1, after - before - 1 + period
            if length >= max(6, 4 * period):
                part = found[begin : begin + length]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    runs.append((begin, length, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Random words with planted repetitions, some inside others."""
    found = []
    while len(found) < rng.randint(0, 200):
        part = rng.choices("abc", k=rng.randint(1, 12))
        found += part * rng.randint(1, 6) + part[: rng.randint(0, len(part))]
        if rng.random() < 0.3:
            found += found[-rng.randint(1, 40) :] * rng.randint(1, 5)
    return found


def test_runs_match_a_search_of_every_period():
    rng = random.Random(5)
    for _ in range(400):
        found = made_up_words(rng)
        numbers = periodic_runs.word_numbers(" ".join(found).encode())
        assert [tuple(r) for r in periodic_runs.periodic_runs(numbers).tolist()] == plain_runs(found), found


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = ("x yy  zzz\n" * 500).encode()
    pieces = list(words.text_pieces(text, 64))
    assert len(pieces) > 50 and b"".join(pieces) == text and all(p[-1:].isspace() for p in pieces)
    monkeypatch.setattr(words.text_pieces, "__defaults__", (64,))
    numbers = periodic_runs.word_numbers(text)
    assert len(numbers) == 1500
    runs = periodic_runs.periodic_runs(numbers)
    assert runs.tolist() == [[0, 1500, 3]]
    assert periodic_runs.without_repetitions(text, runs, 1500) == b"x yy zzz"


def test_extension_stops_at_the_first_difference_of_a_long_stretch():
    found = np.zeros(10_000, np.int32)
    found[7_000] = 1
    assert periodic_runs.agreement(found, 10, 3) == 6_997
    assert periodic_runs.agreement(found, 7_001, 3) == 9_997


def test_odd_rows(spark):
    rows = [(1, "a a a a a a b"), (2, None), (3, ""), (4, " \t "), (None, "x y " * 4), (1, "A a a a a a"), (5, "é é é é é é é"), (6, "one")]
    df = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in rows], SCHEMA).repartition(3)
    got = sorted((r.id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_periodic_text(df).collect())
    assert got == [
        (0, [(0, 8, 2)], "x y"), (1, [], "A a a a a a"), (1, [(0, 6, 1)], "a b"), (2, [], ""), (3, [], ""), (4, [], ""),
        (5, [(0, 7, 1)], "é"), (6, [], "one"),
    ]
    assert periodic_runs.collapse_periodic_text(df.where("false")).count() == 0
    report = {r.doc_id: r for r in periodic_runs.periodic_run_report(df.where("text LIKE 'x%' OR doc_id = 6")).collect()}
    assert (report[None].start, report[None].length, report[None].period, report[None].exponent_milli) == (0, 8, 2, 4000)
    assert (report[6].n_runs, report[6].start, report[6].exponent_milli) == (0, None, None)
