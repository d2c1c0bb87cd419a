"""Near-duplicate documents by SimHash fingerprints, linked through shared neighbours.

A fingerprint has the bits that more than half of a document's shingle hashes have.  Two
fingerprints that differ in at most two bits meet in the middle: some value is at most one bit
away from both.  Every different fingerprint therefore announces itself under its own
value and the 64 values one bit away.  All that meet under a value are linked, and there are at
most 65 of them, however many documents there are, so no group of pairs grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.arrays import text_slices, utf8_buffer
from courtline.llm.words import text_pieces
from courtline.operators.graph import connected_components
from courtline.session import run_dir, share_package_with_workers

BITS = 64
MOST_APART = 2
SEED = 42
#: Parts that the documents of one fingerprint are dealt to when they learn their group.
SALTS = 16


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of `width` words joined by spaces, repeats included, piece by piece.

    A text with fewer words is one shingle; one without words has none.
    """
    held: list[bytes] = []
    complete = False
    for piece in text_pieces(text.lower()):
        held += piece.split()
        if len(held) >= width:
            complete = True
            shingles = map(b" ".join, zip(*(held[i:] for i in range(width)), strict=False))
            yield np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
            held = held[len(held) - width + 1 :]
    if held and not complete:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(held), SEED)], np.uint64)


def fingerprint(text: bytes, width: int) -> np.uint64:
    """The bits set in over half of the shingle hashes; zero for a text without words."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text, width):
        for first in range(0, len(hashes), 1 << 14):
            part = hashes[first : first + (1 << 14)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        total += len(hashes)
    return np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0]


def simhash_documents(df: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(id, fingerprint) of every text, the fingerprint as a signed 64-bit number."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = utf8_buffer(batch.column("text"))
            prints = [fingerprint(data[a:b].tobytes(), width) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fingerprint"])

    return df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(digest, "id long, fingerprint long")


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all different values of `fingerprint` at most two bits apart.

    Those that meet under a value are held as a mask of the bits they differ in from it, so a
    group has a fixed size; all are linked to its least member.
    """
    bit = F.col("bit")
    # Place 64 stands for the fingerprint itself.
    flip = F.when(bit < BITS, F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0).cast("long"))
    announced = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(BITS))).alias("bit")).select(
        F.col("fingerprint").bitwiseXOR(flip).alias("value"), flip.alias("flip"), (bit == BITS).cast("int").alias("itself")
    )
    met = announced.groupBy("value").agg(F.bit_or("flip").alias("flips"), F.max("itself").alias("itself"))
    met = met.where(F.bit_count("flips") + F.col("itself") > 1)
    members = F.expr(
        f"transform(filter(sequence(0, {BITS}), b -> if(b = {BITS}, itself = 1, (shiftright(flips, b) & 1L) = 1)),"
        f" b -> value ^ if(b = {BITS}, 0L, shiftleft(1L, b)))"
    )
    links = met.select(members.alias("members")).select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, MOST_APART)).distinct()


def simhash_groups(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) of every text.

    Fingerprints that differ in at most two bits are linked, and equal ones belong together; a
    component is everything reachable over links, named by its smallest id.  Words are runs
    without white space, A to Z in lower case.  Null, empty and blank texts have the fingerprint
    zero and are linked like any other.  Rows with a null or repeated id count one by one; a component
    of nothing but null ids has a null name.
    """
    spark = df.sparkSession
    share_package_with_workers(spark)
    folder = run_dir(spark, "simhash")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    documents = stored(simhash_documents(df, key, text, width), "fingerprints")
    prints = stored(documents.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "different")
    links = stored(near_fingerprints(prints), "links")
    components = connected_components(links, "a", "b").select(F.col("vertex").alias("fingerprint"), "component")
    grouped = stored(
        prints.join(components, "fingerprint", "left").where("copies > 1 OR component IS NOT NULL")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "grouped"
    )
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select(
        "fingerprint", "component_id", F.lit(True).alias("grouped"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    salted = documents.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    return salted.join(named, ["fingerprint", "salt"], "left").select(
        "id", "fingerprint", F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def simhash_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints over three-word shingles differ in at most two bits."""
    groups = simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
