"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

A document is the set of its word shingles.  One permutation scatters the shingles over a
circle of slots and a second one ranks the slots; shifting the second around the circle
gives every further signature coordinate, so two permutations do the work of
hundreds.  Documents that agree on all rows of a band share a bucket and are candidates.

Equal sets are merged first.  Within a bucket every set is compared with one hub, not with all
others, and then with a second one.  All buckets choose their hubs in the same order, so that sets
that share many buckets mostly meet the same hub.  In buckets that still hold several groups, the sets outside the
largest group are compared with all others, block by block: a block counts the shared shingles of
its sets as one matrix product and returns only links.  Every link is confirmed on the whole
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.arrays import mix, text_slices, utf8_buffer, word_hashes
from courtline.operators.graph import connected_components
from courtline.session import run_dir, save_and_read, share_package_with_workers
from courtline.sources.catalog import remove_own

BANDS, ROWS = 30, 5
COORDINATES = BANDS * ROWS
SLOTS = 1 << 20
HUB_ROUNDS = 2
#: A block holds about this many sets at most, and about this many shingles unless one set has more.
BLOCK_SETS, BLOCK_SHINGLES = 1_000, 2_000_000
#: Shingles per matrix product, which bounds a block's memory.
BLOCK_COLUMNS = 4_096


def most_bits_apart(percent: int) -> int:
    """Differing bits of 128 that linked sets stay below by six standard deviations."""
    differing = (1 - percent / 100) / 2
    return int(np.ceil(128 * differing + 6 * np.sqrt(128 * differing * (1 - differing))))


def slot_ranks() -> np.ndarray:
    """The ranking permutation of the slots, with its start repeated at the end."""
    ranks = np.random.default_rng(41).permutation(SLOTS).astype(np.uint32)
    return np.append(ranks, ranks[:COORDINATES])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than `width` are one shingle."""
    words, ends = word_hashes(data, offsets)
    for first, last in zip(ends[:-1], ends[1:], strict=True):
        n = last - first
        size = min(width, n)
        shingles = np.full(max(n - size + 1, 0) if n else 0, n if n < width else width, np.uint64)
        for shift in range(size):
            shingles = mix(shingles) + words[first + shift : first + shift + len(shingles)]
        yield np.unique(mix(shingles))


def signature(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The least rank of the set's slots under each of the circular shifts."""
    slots = np.unique(shingles & np.uint64(SLOTS - 1)).astype(np.int64)
    shifted = np.lib.stride_tricks.sliding_window_view(ranks, COORDINATES)
    lowest = shifted[slots[:4096]].min(axis=0)
    for first in range(4096, len(slots), 4096):
        lowest = np.minimum(lowest, shifted[slots[first : first + 4096]].min(axis=0))
    return lowest


def sketch_documents(df: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(id, n_shingles, set_hash, set_check, bits, more_bits, bands) of every text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = slot_ranks()
        for batch in text_slices(batches, "text"):
            out = np.zeros((batch.num_rows, 5), np.uint64)
            bands = np.zeros((batch.num_rows, BANDS), np.uint64)
            for row, shingles in enumerate(shingle_sets(*utf8_buffer(batch.column("text")), width)):
                if not len(shingles):
                    continue
                lowest = signature(shingles, ranks).astype(np.uint64)
                bits = np.packbits(mix(lowest[:128] + (np.arange(128, dtype=np.uint64) << np.uint64(32))) & np.uint64(1) == 1).view(np.uint64)
                out[row] = len(shingles), shingles.sum(), mix(shingles ^ np.uint64(0x5DEECE66D)).sum(), *bits
                keys = np.arange(BANDS, dtype=np.uint64)
                for column in lowest.reshape(BANDS, ROWS).T:
                    keys = mix(keys) + column
                bands[row] = mix(keys)
            columns = [pa.array(c.view(np.int64)) for c in np.ascontiguousarray(out.T)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()), pa.array(bands.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns, lists], ["id", "n_shingles", "set_hash", "set_check", "bits", "more_bits", "bands"])

    return df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        sketch, "id long, n_shingles long, set_hash long, set_check long, bits long, more_bits long, bands array<long>"
    )


def full_sets(df: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of rows (id, text): the whole shingle set of each."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = list(shingle_sets(*utf8_buffer(batch.column("text")), width))
            ends = np.cumsum([0, *map(len, sets)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "shingles"])

    return df.select("id", "text").mapInArrow(collect, "id long, shingles array<long>")


def shared_shingles(sizes: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of `left` shares with each of `right`; the sets lie in `shingles` one after another."""
    n_sets = len(sizes)
    rows = np.repeat(np.arange(n_sets), sizes)
    _, columns, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    often = counts > 1
    rows, columns = rows[often[columns]], (np.cumsum(often) - 1)[columns[often[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(left), len(right)))
    n_columns = int(often.sum())
    for first in range(0, n_columns, BLOCK_COLUMNS):
        part = slice(*np.searchsorted(columns, [first, first + BLOCK_COLUMNS]))
        holds = np.zeros((n_sets, min(BLOCK_COLUMNS, n_columns - first)), np.float32)
        holds[rows[part], columns[part] - first] = 1
        shared += holds[left] @ holds[right].T
    return shared


def links_between_groups(labelled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join different components within a bucket, at least one for each pair of a set and a component.

    `labelled` holds (bucket, id, n_shingles, component).  A bucket's outsiders, the sets outside its
    largest component, meet all its sets in a grid of blocks, so no task holds a whole bucket.
    """
    buckets = labelled.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size")
    ).groupBy("bucket").agg(
        F.max(F.struct("n", "size", "component")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.count("*").alias("components")
    ).where("components > 1")

    def blocks(n: F.Column, size: F.Column) -> F.Column:
        return F.ceil(F.greatest(n / BLOCK_SETS, size / BLOCK_SHINGLES)).cast("int")

    buckets = buckets.select(
        "bucket", "main.component", blocks(F.col("n"), F.col("size")).alias("n_right"),
        blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("n_left"),
    ).withColumnRenamed("component", "main")
    turn = F.xxhash64("id")
    members = labelled.join(buckets, "bucket").select(
        "bucket", "id", "component", "n_left", "n_right", F.pmod(turn, "n_right").cast("int").alias("in_right"),
        F.when(F.col("component") != F.col("main"), F.pmod(turn, "n_left").cast("int")).alias("in_left"),
    )
    as_right = F.transform(F.sequence(F.lit(0), F.col("n_left") - 1), lambda x: F.struct(x.alias("left"), F.col("in_right").alias("right")))
    as_left = F.transform(F.sequence(F.lit(0), F.col("n_right") - 1), lambda x: F.struct(F.col("in_left").alias("left"), x.alias("right")))
    placed = members.select(
        "bucket", "id", "component", "in_left", "in_right",
        F.explode(F.when(F.col("in_left").isNull(), as_right).otherwise(F.array_union(as_right, as_left))).alias("block"),
    ).select("*", "block.left", "block.right").drop("block")

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, component, in_left, in_right = (block.column(c).to_numpy() for c in ("id", "component", "in_left", "in_right"))
        lists = block.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        left = np.flatnonzero(in_left == block.column("left")[0].as_py())
        right = np.flatnonzero(in_right == block.column("right")[0].as_py())
        a = b = np.zeros(0, np.int64)
        if len(left) and len(right):
            shared = shared_shingles(sizes, lists.flatten().to_numpy(), left, right)
            either = sizes[left][:, None] + sizes[right] - shared
            linked = (100 * shared >= percent * either) & (component[left][:, None] != component[right])
            x, y = np.nonzero(linked)
            _, first = np.unique(np.stack([x, component[right[y]]]), axis=1, return_index=True)
            a, b = ids[left[x[first]]], ids[right[y[first]]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    # A stated number of partitions keeps small rows with much work from being gathered into few tasks.
    partitions = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = ["bucket", "left", "right"]
    return placed.join(sets, "id").repartition(partitions, *block).groupBy(*block).applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every text.

    Two texts are linked when 100 x shared shingles >= percent x all shingles of both.  A
    component is everything reachable over links; its smallest id names it and is kept.
    Null, empty and blank texts have no shingles and stay on their own.  Bucket misses are the
    only loss: under one in 100,000 for a pair at a similarity of exactly 0.8.
    """
    spark = df.sparkSession
    share_package_with_workers(spark)
    folder = run_dir(spark, "minhash")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        return save_and_read(frame, f"{folder}/{name}")

    sketches = stored(sketch_documents(df, key, text, width), "sketches")
    same_set = ["set_hash", "set_check", "n_shingles"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("rep")), "classes")
    entries = sketches.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").select(
        "id", "n_shingles", "bits", "more_bits", F.explode("bands").alias("bucket")
    )
    shared = entries.groupBy("bucket").count().where("count > 1").select("bucket")
    entries = stored(entries.join(shared, "bucket"), "entries")
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stored(full_sets(texts.join(entries.select("id").distinct(), "id", "left_semi"), width), "sets")

    def apart(a: str, b: str) -> F.Column:
        differing = [F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in ("bits", "more_bits")]
        return differing[0] + differing[1]

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
        both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
            sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"
        )
        common = F.size(F.array_intersect("of_a", "of_b"))
        return both.withColumn("common", common).where(
            100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common"))
        ).select("a", "b")

    def label(links: DataFrame) -> DataFrame:
        return connected_components(links, "a", "b").select(F.col("vertex").alias("id"), "component")

    links = None
    labelled = entries.withColumn("component", F.col("id"))
    for attempt in range(HUB_ROUNDS):
        member = F.struct("id", "bits", "more_bits", "component")
        hubs = labelled.groupBy("bucket").agg(
            F.min(F.struct(F.xxhash64("id", F.lit(attempt)).alias("turn"), "id", "bits", "more_bits", "component")).alias("y"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        ).where("low < high")
        pairs = labelled.select("bucket", member.alias("x")).join(hubs.select("bucket", "y"), "bucket")
        near = (F.col("x.component") != F.col("y.component")) & (apart("x", "y") <= most_bits_apart(percent))
        found = stored(confirmed(pairs.where(near)), f"links-{attempt}")
        links = found if links is None else links.unionByName(found)
        labelled = stored(
            entries.join(label(links), "id", "left").withColumn("component", F.coalesce("component", "id")), f"labelled-{attempt}"
        )
    components = label(links.unionByName(stored(links_between_groups(labelled, sets, percent), "links-between-groups")))
    for name in ("entries", "sets", *(f"labelled-{attempt}" for attempt in range(HUB_ROUNDS))):
        remove_own(spark, f"{folder}/{name}")

    named = classes.join(components.withColumnRenamed("id", "rep"), "rep", "left").select(
        *same_set, F.coalesce("component", "rep").alias("component_id")
    )
    component = F.coalesce("component_id", "id")
    return sketches.join(named, same_set, "left").select(
        "id", "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 85 % of their three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, width=3, percent=85).withColumnRenamed("id", "doc_id")
