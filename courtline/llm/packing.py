"""Packing documents into fixed-length training sequences by non-negative least squares.

Documents are cut at whole windows and then at whole blocks (a quarter window), which leaves
one short piece each.  Shallow combinations of short lengths that fill a block exactly are
enumerated, and least squares finds how often to use each so that together they reproduce the
histogram of lengths.  The counts are rounded; what they leave over, and the blocks, go
into windows longest first.

Only the histogram, never the documents, is solved in one place: its size is bounded by the
window.  Each piece then finds its sequence from its length and its rank among the pieces
of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.tokenizer import ByteBpe, tokenizer_dir
from courtline.session import run_dir, share_package_with_workers

WINDOW = 1024
BLOCKS = 4
DOCUMENT_END = 0
#: Ranks within a length are counted in this many parts, so a common length is no hot key.
RANK_PARTS = 256
Patterns = list[tuple[tuple[int, ...], int]]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    limit = tolerance * max(1.0, np.abs(b).max(initial=0)) * a.shape[0]
    for _ in range(3 * a.shape[0]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gradient.max(initial=-np.inf) <= limit:
            break
        active[gradient.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            chosen = a[:, active]
            trial[active] = np.linalg.solve(chosen.T @ chosen + tolerance * np.eye(chosen.shape[1]), chosen.T @ b)
            falling = active & (trial <= 0)
            if not falling.any():
                break
            step = (x[falling] / np.maximum(x[falling] - trial[falling], 1e-300)).min()
            x += step * (trial - x)
            active &= x > tolerance
            x[~active] = 0
        x = trial
    return x


def fill_blocks(histogram: Counter, block: int) -> Patterns:
    """Pairs and triples of lengths that fill a block, with counts that the histogram affords."""
    fills = [(a, b, block - a - b) for a in range(block // 3 + 1) for b in range(max(a, 1), (block - a) // 2 + 1)]
    fills = [tuple(n for n in fill if n) for fill in fills]
    fills = [f for f in fills if all(histogram[n] for n in f)]
    if not fills:
        return []
    matrix = np.zeros((block, len(fills)))
    for column, fill in enumerate(fills):
        for n in fill:
            matrix[n, column] += 1
    repeats = non_negative_least_squares(matrix, np.array([histogram[n] for n in range(block)], float))
    left, patterns = Counter(histogram), []
    for column in np.argsort(-repeats, kind="stable"):
        need = Counter(fills[column])
        count = min(round(repeats[column]), *(left[n] // k for n, k in need.items()))
        if count > 0:
            patterns.append((fills[column], count))
            left.subtract({n: k * count for n, k in need.items()})
    return patterns


def pack_longest_first(items: Patterns, window: int) -> Patterns:
    """Place groups of equal items into the fullest windows with room, longest items first."""
    room: dict[int, Patterns] = defaultdict(list)
    for item, count in sorted(items, key=lambda p: (-sum(p[0]), p[0])):
        size = sum(item)
        while count:
            space = min((s for s, groups in room.items() if s >= size and groups), default=None)
            if space is None:
                each = min(window // size, count)
                made = count // each
                room[window - each * size].append((item * each, made))
                count -= made * each
                continue
            held, windows = room[space].pop()
            used = min(windows, count)
            if windows > used:
                room[space].append((held, windows - used))
            room[space - size].append((held + item, used))
            count -= used
    return [pattern for space in sorted(room) for pattern in room[space]]


def plan_sequences(histogram: dict[int, int], window: int = WINDOW) -> Patterns:
    """Sequences as (piece lengths, how many such sequences), using up the whole histogram."""
    block, left = window // BLOCKS, Counter(histogram)
    filled = fill_blocks(Counter({n: c for n, c in left.items() if n < block}), block)
    for lengths, count in filled:
        left.subtract({n: k * count for n, k in Counter(lengths).items()})
    return pack_longest_first([*filled, *(((n,), c) for n, c in left.items() if c)], window)


def cut_document(tokens: int, window: int = WINDOW) -> list[int]:
    """Lengths of a document's pieces: whole windows, whole blocks, and the short rest."""
    whole, rest = divmod(tokens, window)
    blocks = rest - rest % (window // BLOCKS)
    return [window] * whole + [n for n in (blocks, rest - blocks) if n]


def tokenised_pieces(df: DataFrame, key: str, text: str, vocabulary_dir: str) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) of the pieces of every document."""
    share_package_with_workers(df.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(vocabulary_dir)
        for batch in batches:
            out: list[tuple] = []
            for name, value in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(coder.ids(value.as_py() or ""), DOCUMENT_END).astype("<u4")
                start = 0
                for length in cut_document(len(ids)):
                    out.append((name, start, length, zlib.crc32(ids[start : start + length].tobytes()), len(ids)))
                    start += length
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def assign_sequences(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (doc_id, start, length, ...) of at most a window.

    `pieces` is read several times and must return the same rows each time.
    """
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_PARTS))
    pieces = pieces.withColumn("_part", part)
    counts = pieces.groupBy("length", "_part").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, used, sequences = [], Counter(), 0
    for lengths, repeats in plan_sequences(histogram, window):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], sequences, offset))
            used[length] += repeats
            offset += length
        sequences += repeats
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    plan = pieces.sparkSession.sparkContext.broadcast(((slots[:, 0] << 44) + slots[:, 1], slots[:, 1:]))

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "start")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(first, ["length", "_part"])
    columns = [c for c in pieces.columns if c != "_part"]
    ranked = ranked.select(*columns, (F.col("_first") + F.col("_rank")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins, where = plan.value
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            slot = where[np.searchsorted(begins, (batch.column("length").to_numpy() << 44) + rank, "right") - 1]
            found = [pa.array(slot[:, 1] + rank - slot[:, 0]), pa.array(slot[:, 2])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*columns, "sequence_id", "offset"])

    schema = T.StructType(ranked.schema.fields[:-1]).add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def pack_documents(df: DataFrame, key: str = "doc_id", text: str = "text", vocabulary_dir: str | None = None) -> DataFrame:
    """Pack all texts into sequences of at most 1,024 tokens; one row per piece of a document.

    Every document is its token ids and a closing 0, so null and empty texts take one token.
    The pieces are written to the shared folder once, so no text is tokenised twice.
    """
    path = run_dir(df.sparkSession, "pieces")
    tokenised_pieces(df, key, text, tokenizer_dir(vocabulary_dir)).write.parquet(path)
    return assign_sequences(df.sparkSession.read.parquet(path))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
