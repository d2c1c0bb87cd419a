"""Locality-sensitive document fingerprints: a quartile digest of hashed byte triplets.

Byte triplets within a sliding window are hashed into 256 buckets and counted.  The digest
holds, for each bucket, the quartile its count falls into, and the text's length on a
logarithmic scale.  Similar texts share most quartiles, so two digests are compared by a
bounded sum of quartile steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import share_package_with_workers

BUCKETS = 256
#: Offsets of the second and third byte of the counted triplets, and odd hash multipliers.
TRIPLETS = ((1, 2), (1, 3), (2, 4))
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: Quartiles at opposite ends weigh double, a length step as much as two quartile steps.
LENGTH_WEIGHT = 2
WORST = 6 * BUCKETS


def bucket_codes(text: bytes) -> np.ndarray:
    """The quartile (0 to 3) of each bucket, then the length's logarithm in eighths."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for salt, (second, third) in enumerate(TRIPLETS):
        n = len(data) - third
        if n > 0:
            mixed = data[:n] * np.uint32(MULTIPLIERS[0]) + data[second : second + n] * np.uint32(MULTIPLIERS[1])
            mixed += data[third:] * np.uint32(MULTIPLIERS[2]) + np.uint32(salt * 0x27D4EB2F)
            mixed ^= mixed >> np.uint32(15)
            counts += np.bincount((mixed * np.uint32(MULTIPLIERS[0])) >> np.uint32(24), minlength=BUCKETS)
    ordered = np.sort(counts)
    quartiles = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(axis=1)
    return np.append(codes, min(255, round(8 * np.log2(len(data) + 1)))).astype(np.uint8)


def fingerprint(codes: np.ndarray) -> str:
    """Two hex digits for the length, then 128 digits of two buckets each."""
    pairs = codes[:-1].reshape(-1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    return bytes([codes[-1]]).hex() + pairs.astype(np.uint8).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, down to 0 for digests that differ as much as they can."""
    steps = np.abs(a.astype(np.int64) - b)
    difference = steps[:-1].sum() + 3 * (steps[:-1] == 3).sum() + LENGTH_WEIGHT * steps[-1]
    return 1 - min(int(difference), WORST) / WORST


def in_descending_runs(df: DataFrame, key: str, text: str, max_runs: int = 2_000, run_rows: int = 4_000) -> DataFrame:
    """Rows (run, borrowed, key, text) cut into key ranges and sorted by descending key within each.

    A run also borrows the row that follows its last one: the next run's first, or for the last
    run the very first row of all.  So every row can be compared with its successor while
    the texts are shuffled only once.  Runs are streamed, so their length is free; `max_runs`
    bounds the range borders that the driver handles.
    """
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"))
    runs = min(max_runs, keys.count() // run_rows + 1)
    cuts = sorted({int(c) for c in keys.approxQuantile("key", [i / runs for i in range(1, runs)], 0.2 / runs)}) if runs > 1 else []
    borders = F.array(*[F.lit(c).cast("long") for c in cuts])
    run = (F.size(F.filter(borders, lambda c: c >= F.col("key"))) if cuts else F.lit(0)).cast("int")
    firsts = keys.groupBy(run.alias("run")).agg(F.max("key").alias("key")).orderBy("run").collect()
    lenders = F.array(*[F.lit(r["key"]).cast("long") for r in firsts])
    borrowers = F.array(*[F.lit(firsts[i - 1]["run"]).cast("int") for i in range(len(firsts))])
    place = F.array_position(lenders, F.col("key")).cast("int") if firsts else F.lit(0)
    own = F.struct(run.alias("run"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.element_at(borrowers, place).alias("run"), F.lit(True).alias("borrowed")) if firsts else own
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    copies = F.when(place > 0, F.array(own, lent)).otherwise(F.array(own))
    rows = rows.select(F.explode(copies).alias("copy"), "key", "text").select("copy.run", "copy.borrowed", "key", "text")
    return rows.repartition("run").sortWithinPartitions("run", "borrowed", F.desc("key"))


def spliced(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and measure how it resembles an edited copy and its successor.

    The successor of a row is the one with the next smaller key; the first row follows the
    last.  The edited copy is the text with its second half overwritten from the successor.
    Null texts count as empty; an empty text has a fingerprint of zeros.  Rows without a key
    are left out, as they have no place in the order.  A single row succeeds itself.
    """
    share_package_with_workers(df.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = held = None
        for batch in batches:
            out: list[tuple] = []
            for next_run, borrowed, next_key, next_text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if next_run != run:
                    run, held = next_run, None
                if borrowed and held is None:
                    continue
                codes = bucket_codes(next_text.encode())
                if held is not None:
                    this_key, this_text, this_codes = held
                    edited = spliced(this_text, next_text).encode()
                    edited_codes = bucket_codes(edited)
                    out.append((
                        this_key, len(this_text), hashlib.sha256(edited).hexdigest(), fingerprint(this_codes),
                        fingerprint(edited_codes), likeness(this_codes, edited_codes), likeness(this_codes, codes),
                    ))
                held = None if borrowed else (next_key, next_text, codes)
            columns = zip(*out, strict=True) if out else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ])
    return in_descending_runs(df, key, text).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and score each against its edited copy and its successor."""
    return fingerprint_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
