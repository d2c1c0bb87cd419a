"""Operators on small texts made up for the tests, against plain recomputations."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm import (
    bpe_stream,
    fingerprints,
    language_id,
    minhash_dedup,
    nearest_vectors,
    packing,
    quality,
    suffix_dedup,
    token_files,
    warc,
)
from courtline.llm.suffix_array import common_prefixes, suffix_array
from courtline.llm.tokenizer import tokenizer_dir

SCHEMA = "doc_id long, text string, score double, id string, length int"


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 0.5, "x", 1) for i, t in texts], SCHEMA).repartition(3)


def words(seed, count, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 400)
    near = [*base[:200], "changed", *base[201:]]
    passage = " ".join(words(2, 120))
    return [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, None), (5, ""), (6, "   "), (7, "Two words"),
        (8, "two WORDS"), (9, "a" * 1500), (10, "é日本 😀 " * 90), (11, f"before {passage} after"), (12, f"other {passage} end"),
        (13, " ".join(words(3, 3000))), (14, "12 34 !!"), (15, "x  y \n z<|endoftext|>"),
    ]


def test_suffix_array_and_common_prefixes_match_sorting():
    rng = random.Random(4)
    for _ in range(60):
        text = bytes(rng.choices(range(rng.choice([1, 2, 5, 256])), k=rng.randint(1, 200)))
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data, len(text)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(data, np.array(order), 30)
        for before, after in itertools.pairwise(order):
            assert shared[after] == min(30, len(os.path.commonprefix([text[before:], text[after:]])))


@pytest.mark.parametrize("most_stretches", [4096, 1])
def test_repeats_match_brute_force(spark, texts, monkeypatch, most_stretches):
    monkeypatch.setattr(suffix_dedup, "MOST_STRETCHES", most_stretches)
    length, data = 100, {i: (t or "").encode() for i, t in texts}
    seen: dict[bytes, int] = {}
    for d in data.values():
        for p in range(len(d) - length + 1):
            seen[d[p : p + length]] = seen.get(d[p : p + length], 0) + 1
    want = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for p in range(len(d) - length + 1):
            if seen[d[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        want[i] = (len(d), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(d, gone, strict=True) if not g))
    got = suffix_dedup.remove_repeats(frame(spark, texts), length=length).collect()
    assert {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_spans_of_a_long_text_hold_every_window_once(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SLICE_BYTES", 64)
    data = np.arange(1000) % 251
    for size in (0, 30, 64, 65, 150, 1000):
        parts = list(suffix_dedup.spans(data[:size], np.array([0, size]), 40))
        windows = [begin + i for begin, part, _ in parts for i in range(len(part) - 39)]
        assert windows == list(range(size - 39))
        assert all((data[begin : begin + len(part)] == part).all() and len(part) <= 64 + 39 for begin, part, _ in parts)


def test_repeats_are_found_in_rows_without_a_key(spark):
    passage = " ".join(words(2, 120))
    got = suffix_dedup.remove_repeats(frame(spark, [(None, f"one {passage}"), (None, f"two {passage}"), (3, f"six {passage}")]), length=100)
    assert sorted((r.id or 0, bytes(r.kept)) for r in got.collect()) == [(0, b"one"), (0, b"two"), (3, b"six")]


def test_near_duplicates_match_brute_force(spark, texts):
    def shingles(text, width=3):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()

    sets = {i: shingles(t) for i, t in texts}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = minhash_dedup.near_duplicates(frame(spark, texts), width=3, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_word_bpe_matches_the_tokenizers_library(spark, texts):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir(), bpe_stream.VOCABULARY))
    coder = bpe_stream.WordBpe(tokenizer_dir())
    assert coder.buffer < 1000
    long_words = ["".join(words(s, 300, "einstrha")) for s in range(20)]
    for text in [*(t or "" for _, t in texts), "It's ΑΣ İI ß", "a\x1cb", *long_words]:
        assert list(coder.encode(text)) == library.encode(text, add_special_tokens=False).ids
    got = {r.doc_id: r for r in bpe_stream.encoded_documents(frame(spark, texts)).collect()}
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_decoder_gives_out_whole_characters():
    coder = bpe_stream.WordBpe(tokenizer_dir())
    decoder = bpe_stream.TokenDecoder.reading(coder)
    pieces = [decoder.feed([i]) for i in coder.encode("wörld 😀 日本")]
    assert "".join(pieces) + decoder.finish() == "wörld 😀 日本 "
    assert all("�" not in p for p in pieces)


def test_packing_places_every_token_once(spark, texts):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
    pieces = packing.pack_documents(frame(spark, texts)).collect()
    for i, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        end = 0
        for p in group:
            assert p.offset == end
            end += p.length
        assert end <= packing.WINDOW


def test_sequence_plan_uses_up_the_histogram_with_little_padding():
    rng = random.Random(6)
    histogram = {n: rng.randint(1, 500) for n in range(1, 257)}
    plan = packing.plan_sequences(histogram)
    used: dict[int, int] = {}
    for lengths, count in plan:
        assert sum(lengths) <= packing.WINDOW
        for n in lengths:
            used[n] = used.get(n, 0) + count
    assert used == histogram
    assert sum(n * c for n, c in histogram.items()) > 0.99 * packing.WINDOW * sum(c for _, c in plan)


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_token_files_give_back_every_length(spark, texts, scratch_dir, block):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    some = [(i, t) for i, t in texts if i != 13]
    index = token_files.write_token_files(frame(spark, some), f"{scratch_dir}/tokens", "doc_id", "text", tokenizer_dir())
    found = token_files.scan_token_files(index.select("file", "file_tokens").distinct(), 50256, block_tokens=block)
    got = {r.key: r.n_tokens for r in index.join(found, ["file", "ordinal"]).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in some}


def test_tokens_after_the_last_end_are_a_document(spark, scratch_dir):
    np.array([5, 6, 9, 9, 7], "<u2").tofile(f"{scratch_dir}/open.bin")
    files = spark.createDataFrame([(f"file://{scratch_dir}/open.bin", 5)], "file string, file_tokens long")
    got = token_files.scan_token_files(files, 9, block_tokens=2).orderBy("ordinal").collect()
    assert [(r.ordinal, r.start, r.n_tokens) for r in got] == [(0, 0, 2), (1, 3, 0), (2, 4, 1)]


@pytest.mark.parametrize("split", [100, 1 << 20])
def test_warc_round_trip(spark, scratch_dir, split):
    html = [None, "", "short", "short", "é" * 80, "é" * 80, "z" * 5000, *(" ".join(words(s, 200)) for s in range(30))]
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    files = warc.write_archives(pages, f"{scratch_dir}/warc")
    got = {r.record_id: r for r in warc.read_archives(files, split).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        r = got[f"<urn:page:{i}>"]
        assert (r.payload_bytes, r.payload_digest) == (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:4>") if i == 5 else ("response", None))


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = {i: rng.standard_normal(16).astype("f4").tolist() for i in range(300)}
    vectors |= {i: vectors[20] for i in range(300, 340)}
    odd = {400: None, 401: [0.0] * 16, 402: [None] + [1.0] * 15, 403: [float("nan")] + [1.0] * 15, 404: [1.0, 2.0], 405: []}
    df = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>")
    got = nearest_vectors.nearest_vectors(df, df.where("vec_id % 20 = 0"), "vec_id", "embedding", k=20).collect()
    hits = 0
    queries = [i for i in vectors if i % 20 == 0]
    for q in queries:
        scores = {i: float(np.einsum("i,i->", np.array(v, float), np.array(vectors[q], float))) for i, v in vectors.items() if i != q}
        found = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert all(r.score == pytest.approx(scores[r.vec_id], rel=1e-12) for r in found)
        hits += len({r.vec_id for r in found} & set(sorted(scores, key=lambda i: (-scores[i], i))[:20]))
    assert hits >= 0.9 * 20 * len(queries)
    assert {r.query_id for r in got} == set(queries)


def test_fingerprints_follow_descending_ids(spark, texts):
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(frame(spark, texts)).collect()}
    ordered = sorted(((i, t or "") for i, t in texts), reverse=True)
    for (i, text), (after, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
        assert (got[i].near_next == 1) == (got[i].fingerprint == got[after].fingerprint)
    assert got[1].fingerprint == got[3].fingerprint != got[13].fingerprint


def test_language_of_held_out_documents(spark, sf001):
    found = language_id.document_languages_job(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts(spark, texts):
    samples = {"one": " ".join(words(1, 400)), "two": " ".join(words(9, 400, "mnopqrst"))}
    got = {r.doc_id: r for r in language_id.identify_language(frame(spark, texts), samples).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {4, 5, 6, 14}
    assert got[1].lang_pred == "one" and got[1].score > 0.99
    assert {r.lang_pred for r in language_id.identify_language(frame(spark, texts), {}).collect()} == {"und"}


def test_languages_are_learned_from_different_texts(spark):
    copies = [(f"copied {group}", "one") for group in range(3) for _ in range(50)]
    docs = spark.createDataFrame([*copies, *((f"single {w}", "one") for w in "abcdefg")], "text string, lang string")
    learned = language_id.sample_languages(docs, "text", "lang", texts=10)["one"].split("\n")
    assert len(learned) == len(set(learned)) == 10


def test_quality_of_held_out_documents(spark, sf001):
    found = quality.document_quality_job(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality").where("quality is not null")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert found.where("score is null or score < 0 or score > 1").isEmpty()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_copies_of_a_text_are_sampled_one_by_one(spark):
    copies = frame(spark, [(i, "the same text") for i in range(2000)])
    assert 120 < len(quality.collect_features(copies, "text", 200)) < 280


def test_empty_tables(spark, scratch_dir):
    none = frame(spark, [(1, "a")]).where("doc_id < 0")
    model = quality.learn_quality(none, none)
    for result in (
        language_id.identify_language(none, {"one": "abc"}), quality.score_quality(none, model), minhash_dedup.near_duplicates(none),
        suffix_dedup.remove_repeats(none), packing.pack_documents(none), bpe_stream.encoded_documents(none), fingerprints.fingerprint_documents(none),
        token_files.write_token_files(none, f"{scratch_dir}/none", "doc_id", "text", tokenizer_dir()),
    ):
        assert result.count() == 0


def test_words_learned_together_get_the_ids_of_words_streamed_alone():
    coder = bpe_stream.WordBpe(tokenizer_dir())
    words = ["a", "banana", "mississippi", "é", "漢字", "a" * 60, "abab" * 15]
    coder.learn(words)
    pieces = {w for chunk in words for w in coder.word.findall(chunk)}
    assert pieces == set(coder.known)
    assert all(coder.known[w] == list(coder.word_ids(w)) for w in pieces)
    coder.learn([])
