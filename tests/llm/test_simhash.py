"""SimHash groups against pairwise comparison, on texts made up for the tests."""

from __future__ import annotations

import random

import xxhash

from courtline.llm import simhash_dedup, words

SCHEMA = "doc_id long, text string, fingerprint int, id string, component_id int"


def plain_fingerprint(text, width=3):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + width]) for i in range(max(len(found) - width + 1, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """{row: least id reachable} by comparing all pairs of (id, fingerprint)."""
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                parent[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(prints):
        least[root(i)] = min(least.get(root(i), key), key)
    return [least[root(i)] for i in range(len(prints))]


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(6)
    base = [rng.choices("abcdefghij", k=300) for _ in range(6)]
    texts = [None, "", " \n", "One", "one", "two Words", "é É ß", "a a a a a"]
    for found in base:
        for _ in range(12):
            changed = list(found)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(300)] = "changed"
            texts.append(" ".join(changed))
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], SCHEMA).repartition(3)
    got = {r.id: r for r in simhash_dedup.simhash_groups(df).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == dict(prints)
    want = plain_groups(prints)
    assert {i: r.component_id for i, r in got.items()} == dict(zip([i for i, _ in rows], want, strict=True))
    assert 10 < len(set(want)) < len(rows) - 10


def test_fingerprints_link_at_two_bits_and_not_at_three(spark):
    rng = random.Random(7)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(40):
        value = rng.getrandbits(64)
        values |= {value} | {value ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 1, 2, 2, 3)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = {(r.a, r.b) for r in simhash_dedup.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert all((signed[a] ^ signed[b]).bit_count() in (1, 2) for a, b in links)
    numbers = sorted(values)
    names = plain_groups([(v, v) for v in numbers])
    parent = {v: v for v in numbers}
    for _ in numbers:
        for a, b in links:
            parent[signed[a]] = parent[signed[b]] = min(parent[signed[a]], parent[signed[b]])
    assert [parent[v] for v in numbers] == names


def test_pieces_of_long_texts_give_the_same_fingerprint(monkeypatch):
    text = " ".join(random.Random(8).choices(["ab", "c", "def", "G"], k=3000))
    monkeypatch.setattr(words.text_pieces, "__defaults__", (50,))
    for part in (text, text[:9], "ab c", " ab"):
        assert int(simhash_dedup.fingerprint(part.encode(), 3)) == plain_fingerprint(part)


def test_odd_rows(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "q r s t"), (3, None), (2, "")]
    df = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], SCHEMA)
    got = sorted(((r.id or 0, r.component_id) for r in simhash_dedup.simhash_groups(df).collect()))
    assert got == [(0, 7), (0, 7), (2, 2), (3, 2), (7, 7), (7, 7)]
    assert simhash_dedup.simhash_groups(df.where("false")).count() == 0
