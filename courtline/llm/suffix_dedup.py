"""Removal of long byte strings that occur more than once, found with suffix arrays.

Every window of the given length is assigned to an anchor inside it: the byte string whose
hash is smallest.  Equal windows have equal anchors wherever they stand, so stretches of text can
be dealt out by anchor, and only anchors that occur more than once matter.  Equal stretches
are merged and counted first; a suffix array over the different stretches of an anchor then
shows which of their windows they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.arrays import mix, text_slices, utf8_buffer
from courtline.llm.suffix_array import common_prefixes, suffix_array
from courtline.session import run_dir, save_and_read, share_package_with_workers, with_row_keys
from courtline.sources.catalog import remove_own

#: Bytes of text looked at together; the work arrays take about 112 times as much.
SLICE_BYTES = 1 << 19
#: Bytes sorted at a time; an anchor's stretches stay together.
SHARD_BYTES = 1 << 20
#: An anchor with more different stretches than this has its windows counted one by one
#: across the cluster, so that no task has to hold them all.
MOST_STRETCHES = 4096
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    return np.append(np.uint64(1), np.cumprod(np.full(count, base, np.uint64)))


class SubstringHashes:
    """64-bit hashes of any substrings of a buffer, each in constant time."""

    def __init__(self, data: np.ndarray, base: int):
        size = 1 << max(16, int(len(data)).bit_length())
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))[data]
        self.sums = np.append(np.uint64(0), np.cumsum(values * _powers(base, size)[: len(data)]))
        self.inverse = _powers(pow(base, -1, 1 << 64), size)

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[: len(self.sums)][start])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    blocks = -(-len(values) // width)
    grid = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    grid[: len(values)] = values
    grid = grid.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one anchor: (text, start, windows, last, copies, key, hash, check).

    `start` counts from the text's first byte.  Equal runs that follow each other, as in
    periodic text, are one row with their number of copies and the start of the last.
    """
    gram = length // 4
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(8))
    one, two = (SubstringHashes(data, base) for base in BASES)
    grams = one.of(slice(0, len(data) - gram + 1), slice(gram, None))
    place = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    chosen = sliding_minimum((grams & ~low) | (low - place), length - gram + 1)
    anchor = (low - (chosen & low)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[text + 1]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    windows = np.diff(np.append(start, len(anchor)))
    start, windows = start[inside[start]], windows[inside[start]]
    stop = start + windows - 1 + length
    text, key, hashed, check = text[start], grams[anchor[start]], one.of(start, stop), two.of(start, stop)
    first = np.ones(len(start), bool)
    first[1:] = (hashed[1:] != hashed[:-1]) | (check[1:] != check[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(first)
    copies = np.diff(np.append(heads, len(start)))
    origin = offsets[text[heads]]
    last = start[heads + copies - 1] - origin
    return text[heads], start[heads] - origin, windows[heads], last, copies, *(h[heads].view(np.int64) for h in (key, hashed, check))


def spans(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts as they are, or a single long text cut up so that every window lies whole in one span: (begin, data, offsets)."""
    if len(offsets) > 2 or len(data) <= SLICE_BYTES:
        yield 0, data, offsets
        return
    for begin in range(0, len(data) - length + 1, SLICE_BYTES):
        part = data[begin : begin + SLICE_BYTES + length - 1]
        yield begin, part, np.array([0, len(part)])


def repeated_windows(stretches: list[bytes], windows: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch, which of its windows occur more than once among all the stretches."""
    text = np.frombuffer(b"".join(stretches), np.uint8)
    begin = np.cumsum([0, *map(len, stretches)])[:-1]
    order = suffix_array(text, length)
    long_match = common_prefixes(text, order, length)[order] >= length
    weight = np.zeros(len(text), np.int64)
    place = np.repeat(begin, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    weight[place] = np.repeat(copies, windows)
    group = np.cumsum(~long_match) - 1
    total = np.bincount(group, weight[order])
    repeated = np.zeros(len(text), bool)
    repeated[order] = total[group] > 1
    return [repeated[b : b + n] for b, n in zip(begin, windows, strict=True)]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - 1


def remove_repeats(
    df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, keep: tuple[str, ...] = ()
) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every text, seen as UTF-8 bytes, and the columns in `keep`.

    Every byte covered by a string of `length` bytes that also starts anywhere else, in the
    same text or another, is removed; overlapping occurrences count, and all occurrences go.
    `kept` holds the other bytes; a cut may fall inside a character.  Null texts are empty.
    Rows count one by one, whether their keys are null, repeated or neither.
    """
    spark = df.sparkSession
    share_package_with_workers(spark)
    folder = run_dir(spark, "repeats")
    # Within this function `id` is the row's own key; the given one is only carried along.
    texts = with_row_keys(df.select(F.col(key).cast("long").alias("given"), F.col(text).alias("text"), *keep), "id")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        return save_and_read(frame, f"{folder}/{name}")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            for begin, data, offsets in spans(*utf8_buffer(batch.column("text")), length):
                owner, start, windows, last, *columns = anchored_stretches(data, offsets, length)
                columns = [start + begin, windows, last + begin, *columns]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), *map(pa.array, columns)], ["id", *names])

    names = ["start", "windows", "last", "copies", "anchor", "hash", "check"]
    stretches = stored(texts.select("id", "text").mapInArrow(find, "id long, " + ", ".join(f"{n} long" for n in names)), "stretches")
    common = stretches.groupBy("anchor").agg(F.count("*").alias("n"), F.max("copies").alias("copies")).where("n > 1 OR copies > 1").select("anchor")
    stretches = stored(stretches.join(common, "anchor"), "common")
    remove_own(spark, f"{folder}/stretches")

    content = ["anchor", "hash", "check"]
    classes = stored(
        stretches.groupBy(*content).agg(F.sum("copies").alias("copies"), F.min(F.struct("id", "start", "windows")).alias("sample")), "classes"
    )
    variants = classes.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    wanted = classes.join(variants, "anchor").select("sample.*", "anchor", "copies", "variants")
    wanted = wanted.groupBy("id").agg(F.collect_list(F.struct("start", "windows", "anchor", "copies", "variants")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            data, offsets = utf8_buffer(batch.column("text"))
            lists = batch.column("wanted")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            fields = dict(zip(("start", "windows", "anchor", "copies", "variants"), lists.flatten().flatten(), strict=True))
            begin = offsets[owner] + fields["start"].to_numpy()
            stop = begin + fields["windows"].to_numpy() - 1 + length
            pieces = pa.array([data[a:b].tobytes() for a, b in zip(begin, stop, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), *fields.values(), pieces], ["id", *fields, "piece"])

    pieces = stored(
        texts.select("id", "text").join(wanted, "id").mapInArrow(cut, "id long, start long, windows long, anchor long, copies long, variants long, piece binary"), "pieces"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def flush() -> pa.RecordBatch:
            ids, starts, windows, _, copies, parts = zip(*held, strict=True)
            found = [runs(flags) for flags in repeated_windows(list(parts), np.array(windows), np.array(copies), length)]
            owner = np.repeat(np.arange(len(held)), [len(first) for first, _ in found])
            begin = np.array(starts)[owner]
            edges = [begin + np.concatenate([f[i] for f in found]) for i in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(np.array(ids)[owner]), *map(pa.array, edges)], ["id", "first", "last"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SHARD_BYTES and row[3] != held[-1][3]:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield flush()

    def separate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "piece", SLICE_BYTES // 8):
            data, offsets = utf8_buffer(batch.column("piece"))
            windows = batch.column("windows").to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), windows)
            shift = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            begin = offsets[owner] + shift
            hashes = [SubstringHashes(data, base).of(begin, begin + length).view(np.int64) for base in BASES]
            columns = [batch.column("id").to_numpy()[owner], batch.column("start").to_numpy()[owner] + shift, batch.column("copies").to_numpy()[owner], *hashes]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "first", "copies", "hash", "check"])

    columns = ["id", "start", "windows", "anchor", "copies", "piece"]
    few = pieces.where(F.col("variants") <= MOST_STRETCHES).select(*columns).repartition("anchor").sortWithinPartitions("anchor")
    removed = few.mapInArrow(compare, "id long, first long, last long")
    many = pieces.where(F.col("variants") > MOST_STRETCHES).select(*columns)
    single = many.mapInArrow(separate, "id long, first long, copies long, hash long, check long")
    often = single.groupBy("hash", "check").agg(F.sum("copies").alias("n")).where("n > 1").select("hash", "check")
    removed = removed.unionByName(single.join(often, ["hash", "check"], "left_semi").select("id", "first", F.col("first").alias("last")))
    whole = stretches.join(classes.where("copies > 1").select(*content), content, "left_semi")
    removed = removed.unionByName(whole.select("id", F.col("start").alias("first"), (F.col("last") + F.col("windows") - 1).alias("last")))
    removed = stored(removed, "spans")
    for name in ("common", "classes", "pieces"):
        remove_own(spark, f"{folder}/{name}")
    removed = removed.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            data, offsets = utf8_buffer(batch.column("text"))
            lists = batch.column("spans").fill_null([])
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            first, last = (c.to_numpy() for c in lists.flatten().flatten())
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, offsets[owner] + first, 1)
            np.add.at(edges, offsets[owner] + last + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1] | (text_of[1:] != text_of[:-1])
            removed, spans_found = (np.bincount(text_of[f], minlength=batch.num_rows) for f in (gone, begins))
            left = np.append(0, np.cumsum(np.diff(offsets) - removed))
            kept = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(left.astype("<i8")), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("given"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans_found), kept.cast(pa.binary()), *map(batch.column, keep)],
                ["id", "n_bytes", "n_removed", "n_spans", "kept", *keep],
            )

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    schema = ", ".join([schema, *(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)])
    return texts.join(removed, "id", "left").mapInArrow(remove, schema)


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents what any 400-byte string repeats, and digest the rest."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
