"""The corpus pipeline over the small tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_documents(spark, odd, scratch_dir):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, odd).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        after = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns
        assert len(after) == len(set(after)) and 0.6 * len(before) < len(after) and set(after) <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(after)


def test_documents_keep_a_language_only_if_they_read_like_it(spark, odd):
    # All texts are made up: two invented languages, one that is never labelled, and letter junk.
    rng = random.Random(5)
    letters = {"one": "abcdefgh", "two": "ijklmnop", "other": "qrstuvwx"}
    known = {name: ["".join(rng.choices(of, k=rng.randint(2, 7))) for _ in range(80)] for name, of in letters.items()}

    def text(name):
        return " ".join(rng.choices(known[name], k=150))

    clean = [(i, text(name), name) for i, name in enumerate(["one", "two"] * 30)]
    junk = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=900))
    rows = [*clean, (100, text("one"), "two"), (101, text("two"), None), (102, text("other"), None), (103, junk, "one"), (104, "12 34", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, odd).collect()}
    assert got == {i: name for i, _, name in clean} | {100: "one", 101: "two"}


def test_near_duplicates_without_an_id_are_kept_once(spark, odd):
    # All texts are made up of random words.
    rng = random.Random(6)

    def text(count):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(count))

    passage, alone, twice, named = text(60), text(80), text(80), text(80)
    starts = [text(40) for _ in range(3)]
    rows = [(None, alone), (None, twice), (None, twice), (None, named), (7, named), (7, named), *((i, f"{s} {passage}") for i, s in zip((None, None, 9), starts))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, odd)
    want = [(None, alone), (None, twice), (7, named), *rows[-3:]]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((i or 0, t) for i, t in want)


def test_repeated_passages_are_cut_without_an_id(spark, odd):
    # The texts are made up; the words before the passage end differently, so that only the passage repeats.
    passage = " ".join("".join(random.Random(i).choices("abcdefgh", k=6)) for i in range(60))
    starts = [(None, "first"), (None, "second"), (9, "all")]
    docs = spark.createDataFrame([(i, f"{s} {passage}", 500) for i, s in starts], "doc_id long, text string, n_chars long")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, odd).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in cut) == [(0, "first", 5), (0, "second", 6), (9, "all", 3)]


def test_only_characters_that_a_cut_broke_are_left_out(spark):
    whole = "a\u00e9\u20ac\U0001f600\ufffdz"
    rows = [(whole.encode(),), ("\u20ac".encode()[1:] + whole.encode() + "\U0001f600".encode()[:3],), (b"",)]
    frame = spark.createDataFrame(rows, "kept binary")
    texts = [r.text for r in frame.select(corpus_pipeline.without_broken_characters(frame.kept).alias("text")).collect()]
    assert texts == [whole, whole, ""]


def test_columns_named_like_inner_ones_pass_all_filters(spark, odd):
    # The texts are made up of random words.
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(2)]
    docs = spark.createDataFrame([(i, t, len(t), f"row {i}", i) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, _row string, id long")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages):
        assert sorted(stage(spark, docs, odd).collect()) == sorted(docs.collect())
