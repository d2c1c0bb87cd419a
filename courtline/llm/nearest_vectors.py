"""Approximate nearest neighbours from randomly rotated one-bit codes.

Vectors are rotated at random into a longer space and only the signs are kept, packed into
bits, with two correction scalars each: the length, and how well the signs match the
vector.  From these an inner product with any query is estimated together with an error bound.
A candidate is compared exactly only if its upper bound reaches the best lower bounds so far.

Vectors are stored in blocks.  Each block of queries meets each block of vectors once, and
every such meeting passes on only its best candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.session import run_dir, share_package_with_workers

CODE_BITS_PER_DIMENSION = 4
BLOCK_ROWS = 4096
#: Standard deviations of the estimate that its error bound covers.
CONFIDENCE = 3.5


def rotation(dimensions: int) -> np.ndarray:
    """Orthonormal rows that turn a vector into `CODE_BITS_PER_DIMENSION` times as many values."""
    length = max(64, -(-dimensions * CODE_BITS_PER_DIMENSION // 8) * 8)
    gaussian = np.random.default_rng(dimensions).standard_normal((length, dimensions))
    return np.linalg.qr(gaussian)[0].T.astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated vectors, their lengths, and their match with the signs."""
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    rotated = (vectors / norms[:, None]).astype(np.float32) @ rotation(vectors.shape[1])
    match = np.abs(rotated).sum(axis=1).astype(float) / np.sqrt(rotated.shape[1])
    return np.packbits(rotated > 0, axis=1), norms, match


def estimate(codes: np.ndarray, norms: np.ndarray, match: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of queries (rows) with coded vectors (columns), and their error bounds."""
    turned = queries.astype(np.float32) @ rotation(queries.shape[1])
    bits = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    length = bits.shape[1]
    products = (turned @ bits.T) / np.sqrt(length) * (norms / match)
    spread = norms * np.sqrt(np.maximum(1 / match**2 - 1, 0) / (length - 1))
    return products, CONFIDENCE * np.linalg.norm(turned, axis=1)[:, None] * spread


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, code: tuple, k: int) -> Iterator[tuple]:
    """(query, vector, score) of each query's k best in a block, by exact score, then least id."""
    exact = vectors.astype(float)
    for first in range(0, len(queries), 256):
        products, error = estimate(*code, queries[first : first + 256])
        own = query_ids[first : first + 256, None] == ids
        lower = np.where(own, -np.inf, products - error)
        enough = np.partition(lower, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(lower), -np.inf)
        near = (products + error >= enough[:, None]) & ~own
        for row, query in enumerate(queries[first : first + 256].astype(float)):
            candidates = np.flatnonzero(near[row])
            scores = np.einsum("ij,j->i", exact[candidates], query)
            order = np.lexsort((ids[candidates], -scores))[:k]
            for i in order:
                yield int(query_ids[first + row]), int(ids[candidates[i]]), float(scores[i])


def vector_blocks(df: DataFrame, key: str, vector: str, with_codes: bool) -> DataFrame:
    """Usable vectors in blocks of one dimensionality: ids, vectors and codes as packed bytes.

    Null, empty and zero vectors, and those with a null or non-finite component, are left out.
    """
    values = F.transform(F.col(vector), lambda x: x.cast("float"))
    usable = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), values.alias("v")).where(
        F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists("v", lambda x: x != 0)
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, ids = batch.column("v"), batch.column("id").to_numpy()
            lengths, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
            starts = np.cumsum(lengths) - lengths
            for dimensions in np.unique(lengths):
                rows = np.flatnonzero(lengths == dimensions)
                for first in range(0, len(rows), BLOCK_ROWS):
                    chosen = rows[first : first + BLOCK_ROWS]
                    vectors = values[starts[chosen][:, None] + np.arange(dimensions)].astype("<f4")
                    parts = [ids[chosen].astype("<i8"), vectors, *(encode(vectors) if with_codes else ())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(dimensions)], pa.int32()), *(pa.array([np.ascontiguousarray(p).tobytes()], pa.binary()) for p in parts)], names
                    )

    names = ["dimensions", "ids", "vectors", *(("codes", "norms", "matches") if with_codes else ())]
    return usable.mapInArrow(pack, "dimensions int, " + ", ".join(f"{n} binary" for n in names[1:]))


def nearest_vectors(df: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of every query.

    Every query row is compared with every other row of `df` of the same dimensionality.
    Scores are exact, in double precision; ties go to the smaller id.  Fewer than k rows
    come back only where there are fewer candidates.
    """
    spark = df.sparkSession
    share_package_with_workers(spark)
    folder = run_dir(spark, "vectors")
    vector_blocks(df, key, vector, True).write.parquet(f"{folder}/index")
    vector_blocks(queries, key, vector, False).write.parquet(f"{folder}/queries")
    index = spark.read.parquet(f"{folder}/index")
    asked = spark.read.parquet(f"{folder}/queries").select("dimensions", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    # The index is dealt into numbered parts that each meet all queries; a stated number of partitions keeps
    # few rows with much work from being gathered into one task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cell = ["dimensions", "part"]
    index = index.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).repartition(2 * parts, *cell)
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition(2 * parts, *cell)
    meetings = index.join(asked, cell)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                shape = (-1, cell["dimensions"])
                ids = np.frombuffer(cell["ids"], "<i8")
                code = (np.frombuffer(cell["codes"], np.uint8).reshape(len(ids), -1), np.frombuffer(cell["norms"]), np.frombuffer(cell["matches"]))
                found = list(best_in_block(
                    np.frombuffer(cell["queries"], "<f4").reshape(shape), np.frombuffer(cell["query_ids"], "<i8"),
                    np.frombuffer(cell["vectors"], "<f4").reshape(shape), ids, code, k,
                ))
                columns = zip(*found, strict=True) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    found = meetings.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")
