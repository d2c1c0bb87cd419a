"""Spelling variants against comparing all words, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from courtline.llm import spelling_variants

SCHEMA = "doc_id long, text string, word int, n string, form int"


def words_one_edit_apart(words):
    """{word: others} by writing out every word with one letter left out or covered."""
    covered, shorter = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            covered[w[:i] + "?" + w[i + 1 :]].add(w)
            shorter[w[:i] + w[i + 1 :]].add(w)
    near = {w: set(shorter.get(w, ())) for w in words}
    for w in words:
        for i in range(len(w)):
            near[w] |= covered[w[:i] + "?" + w[i + 1 :]] | ({w[:i] + w[i + 1 :]} & near.keys())
    return {w: found - {w} for w, found in near.items()}


def plain_variants(texts, least_letters=6, least_count=5, times=5):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = words_one_edit_apart(counts)
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def made_up_texts(seed, letters, n_words):
    rng = random.Random(seed)
    texts = [None, "", "Ünïcode ünïcode", "éééééé " * 7, "ééééééé " * 40, "aaaaaaa " * 5 + "AAAAAAAA " * 30, "×÷×÷×÷ " * 5]
    for _ in range(n_words):
        word = "".join(rng.choices(letters, k=rng.randint(5, 11)))
        count = 700
        while count >= 4:
            texts.append(f"{word}. " * count)
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(["", rng.choice(letters), word[place] + rng.choice(letters)]) + word[place + 1 :]
            count //= rng.choice([1, 2, 5, 6])
            if rng.random() < 0.1:
                break
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("letters", "block"), [("ab", 2000), ("abcdeÿ", 3), ("abcdefghijklm", 2000)])
def test_variants_match_comparing_all_words(spark, monkeypatch, letters, block):
    monkeypatch.setattr(spelling_variants, "BLOCK_PIVOTS", block)
    texts = made_up_texts(len(letters), letters, 60)
    df = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.spelling_variants(df).collect()}
    want = plain_variants(texts)
    assert got == want
    assert any(form and root != form for form, root, *_ in want.values())


def test_pivots_are_the_rarest_pairs_that_do_not_overlap():
    ranks = {"ab": 0, "bc": 1, "cd": 2, "de": 3, "ef": 4}
    prefix, pivots = spelling_variants.prefix_and_pivots("abcdef", ranks)
    assert prefix == [(0, 0), (1, 1), (2, 2)]
    assert pivots == [(0, 0), (2, 2)]
    prefix, pivots = spelling_variants.prefix_and_pivots("aaaa", {"aa": 0})
    assert len(prefix) == 3 and pivots == [(0, 0), (2, 0)]


def test_tables_without_words(spark):
    df = spark.createDataFrame([(1, None, 1, "x", 2), (2, "short words only", 1, "x", 2)], SCHEMA)
    assert spelling_variants.spelling_variants(df).count() == 0
    assert spelling_variants.spelling_variants(df.where("false")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(df, least_letters=3)
