"""Document lengths from flat token files that have no index.

A token file is a plain run of fixed-width ids in which an end-of-document id closes every
document.  Tasks scan blocks of the files for that id with vectorised comparisons.  A prefix
scan over the small per-block summaries (documents closed, last closing position) then tells
each block which document it starts in and where that document began.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tokenizer import ByteBpe, tokenizer_dir
from courtline.session import cut_lineage, run_dir, share_package_with_workers

BLOCK_TOKENS = 4 << 20


def write_token_files(df: DataFrame, folder: str, key: str, text: str, vocabulary_dir: str) -> DataFrame:
    """Tokenise texts into one flat file of 16-bit ids per task; the end id closes each text.

    Returns (file, file_tokens, ordinal, key): which text is where, in writing order.  A task
    that runs again writes another file, and only the finished task's file is returned.  Null
    texts count as empty.  A marker written out in a text is ordinary text, so the end id
    occurs nowhere else.  `folder` must be shared by the cluster.
    """
    share_package_with_workers(df.sparkSession)
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(base)
        name, coder, keys, total = f"tokens-{uuid.uuid4().hex}.bin", ByteBpe(vocabulary_dir), [], 0
        with files.open_output_stream(f"{base}/{name}") as out:
            for batch in batches:
                keys.append(batch.column("key"))
                for value in batch.column("text"):
                    ids = np.append(coder.ids(value.as_py() or "", specials=False), coder.end_id).astype("<u2")
                    total += len(ids)
                    out.write(ids.tobytes())
        ordinal = 0
        for column in keys:
            n = len(column)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{name}"] * n), pa.array([total] * n, pa.int64()), pa.array(np.arange(ordinal, ordinal + n)), column],
                ["file", "file_tokens", "ordinal", "key"],
            )
            ordinal += n

    index = f"{folder}/index"
    rows.mapInArrow(write, "file string, file_tokens long, ordinal long, key long").write.parquet(index)
    return df.sparkSession.read.parquet(index)


def scan_token_files(files: DataFrame, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, ordinal, start, n_tokens) of every document in the files (file, file_tokens).

    `n_tokens` leaves out the end id.  Tokens after a file's last end id are one more
    document; a file without tokens has none.
    """
    blocks = files.where("file_tokens > 0").select(
        "file", F.explode(F.sequence(F.lit(0).cast("long"), F.col("file_tokens") - 1, F.lit(block_tokens).cast("long"))).alias("block")
    )

    def find_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, path = pa.fs.FileSystem.from_uri(name)
                with system.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(block_tokens * width, block * width), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + block
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(ends), pa.string()), pa.array(np.full(len(ends), block)), pa.array(np.arange(len(ends))), pa.array(ends), pa.array(np.append(block, ends[:-1] + 1)[: len(ends)])],
                    ["file", "block", "place", "stop", "start"],
                )

    # A stated number of partitions keeps these small rows from being gathered into one task.
    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = cut_lineage(blocks.repartition(partitions, "file", "block").mapInArrow(find_ends, "file string, block long, place long, stop long, start long"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = ends.groupBy("file", "block").agg(F.count("*").alias("closed"), F.max("stop").alias("last"))
    carried = summary.select(
        "file", "block", F.coalesce(F.sum("closed").over(before), F.lit(0)).alias("earlier"), (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open")
    )
    start = F.when(F.col("place") == 0, F.col("open")).otherwise(F.col("start"))
    closed = ends.join(carried, ["file", "block"]).select(
        "file", (F.col("earlier") + F.col("place")).alias("ordinal"), start.alias("start"), (F.col("stop") - start).alias("n_tokens")
    )
    totals = summary.groupBy("file").agg(F.sum("closed").alias("closed"), (F.max("last") + 1).alias("open"))
    rest = files.join(totals, "file", "left").select(
        "file", F.coalesce("closed", F.lit(0)).alias("ordinal"), F.coalesce("open", F.lit(0)).alias("start"), "file_tokens"
    ).where("start < file_tokens").select("file", "ordinal", "start", (F.col("file_tokens") - F.col("start")).alias("n_tokens"))
    return closed.unionByName(rest)


def document_token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents into flat files, then recover each document's tokens by scanning them."""
    folder, vocabulary = run_dir(spark, "tokens"), tokenizer_dir()
    index = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, "doc_id", "text", vocabulary)
    found = scan_token_files(index.select("file", "file_tokens").distinct(), ByteBpe(vocabulary).end_id)
    return index.join(found, ["file", "ordinal"]).select(F.col("key").alias("doc_id"), "n_tokens", "file", "ordinal", "start")
