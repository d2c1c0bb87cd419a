"""Turn raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept and returns those it keeps; the
last one returns the packed pieces.  Between stages the documents are written to the
cluster's shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.language_id import identify_language, sample_languages
from courtline.llm.minhash_dedup import near_duplicates
from courtline.llm.packing import pack_documents
from courtline.llm.quality import learn_document_quality, score_quality
from courtline.llm.suffix_dedup import remove_repeats
from courtline.session import run_dir, save_and_read, with_row_keys

#: Documents scored lower than this as to quality are dropped.
LEAST_QUALITY = 0.3
#: Bytes that must repeat elsewhere for a passage to be cut: somewhat less than fifty words.
REPEATED_BYTES = 200
#: UTF-8 characters of one to four bytes.
WHOLE_CHARACTERS = r"[\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read like none of the table's languages, and correct the language of the others.

    A given language stays unless the text does not read like it; then, and where none was
    given, the one that explains the text best is named.
    """
    rows = docs.select(F.struct("*").alias("document"), "text")
    found = identify_language(rows, sample_languages(docs, "text", "lang"), keep=("document",))
    kept = found.where(F.array_contains("reads_like", F.col("lang_pred")))
    lang = F.when(F.array_contains("reads_like", F.col("document.lang")), F.col("document.lang")).otherwise(F.col("lang_pred"))
    return kept.select(*[lang.alias("lang") if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read like junk to a model learned from documents marked good."""
    model = learn_document_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(docs.select(F.struct("*").alias("document"), "text"), model, keep=("document",))
    return scored.where(F.col("score") >= LEAST_QUALITY).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of every group of near duplicates, and one of each id.

    Documents without an id come last in a group and count one by one.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = with_row_keys(docs.select("doc_id", "text", F.struct(*rest).alias("document")), "_row")
    groups = near_duplicates(rows, key="_row").select(F.col("id").alias("_row"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = rows.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(F.min(place).alias("first")).select("first.*")
    unnamed = F.when(F.col("unnamed"), F.col("_row"))
    kept = first.groupBy("doc_id", unnamed.alias("unnamed_row")).agg(F.min("_row").alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").select(*[F.col("document")[c].alias(c) if c in rest else c for c in docs.columns])


def without_broken_characters(data: Column) -> Column:
    """UTF-8 bytes as text, without the bytes of characters that were cut in two."""
    one_char_per_byte = F.decode(data, "ISO-8859-1")
    return F.encode(F.regexp_replace(one_char_per_byte, f"({WHOLE_CHARACTERS})|[\\x80-\\xFF]", "$1"), "ISO-8859-1").cast("string")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that occur more than once; documents left blank are dropped."""
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select("doc_id", "text", F.struct(*rest).alias("document"))
    cleaned = remove_repeats(rows, length=REPEATED_BYTES, keep=("document",))
    cut = F.col("n_removed") > 0
    cleaned = cleaned.withColumn("text", F.when(cut, without_broken_characters(F.col("kept"))).otherwise(F.col("kept").cast("string")))
    n_chars = F.when(cut, F.char_length("text").cast("long")).otherwise(F.col("document.n_chars"))
    changed = {"text": F.col("text"), "n_chars": n_chars}
    return cleaned.where(F.trim("text") != "").select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table `documents` through all stages; returns the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = save_and_read(stage(spark, docs, data_dir), f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
