"""Near names against comparing all pairs."""

from __future__ import annotations

import itertools
import random
import unicodedata
from collections import Counter

import pytest

from courtline.operators.edit_distance import near_texts
from courtline.plans import name_checks
from tests.conftest import duck


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def near(texts):
    pairs = ((a, b) for a, b in itertools.combinations(sorted(texts), 2) if abs(len(a) - len(b)) <= 2)
    return {(a, b, d) for a, b in pairs if (d := distance(a, b)) <= 2}


def test_near_texts_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = {"", "a", "b", "ab", "aaaaaa", "aaaaaaaa", "éé é", "😀bcdefg", "bcdefg"}
    for length in (3, 4, 5, 6, 7, 9, 14):
        for _ in range(25):
            word = rng.choices("abcd", k=length)
            texts.add("".join(word))
            for _ in range(rng.randint(1, 3)):
                place = rng.randrange(len(word))
                word[place : place + 1] = rng.choice([[], [rng.choice("abcd")], [word[place], rng.choice("abcd")]])
                texts.add("".join(word))
                word = word or ["a"]
    rows = [("x", t) for t in texts] + [("y", t) for t in sorted(texts)[:40]]
    got = near_texts(spark.createDataFrame(rows, "kind string, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([("x", *p) for p in near(texts)] + [("y", *p) for p in near(sorted(texts)[:40])])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_misspelt_names_match_comparing_all_pairs(spark, sf0001, odd, folder):
    data_dir = odd if folder == "odd" else sf0001
    con, want = duck(data_dir), set()
    for kind, sources in {
        "player": [("firstName", "lastName", "players"), ("firstName", "lastName", "player_statistics")],
        "team": [("teamCity", "teamName", "team_histories"), ("teamCity", "teamName", "team_statistics")],
        "arena": [("name", "''", "arenas")],
    }.items():
        counts = Counter()
        for first, last, table in sources:
            for (name,) in con.execute(f"SELECT {first} || ' ' || {last} FROM {table}").fetchall():
                if name is not None:
                    counts[" ".join(unicodedata.normalize("NFC", name).casefold().split())] += 1
        want |= {(kind, a, b, d, counts[a], counts[b]) for a, b, d in near(counts)}
    got = name_checks.misspelt_names_job(spark, data_dir).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
