"""Names that are suspiciously close to other names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.names import name_key
from courtline.operators.edit_distance import near_texts
from courtline.session import cut_lineage
from courtline.sources.drops import read_drops


def count_names(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """(kind, text, n): rows that carry each normalised name, from frames (first, last) by kind."""
    counted = None
    for kind, names in sources:
        spelt = names.toDF("first", "last").groupBy("first", "last").count().select(F.lit(kind).alias("kind"), "*")
        counted = spelt if counted is None else counted.unionByName(spelt)
    keyed = counted.select("kind", name_key("first", "last").alias("text"), "count").where("text IS NOT NULL")
    return keyed.groupBy("kind", "text").agg(F.sum("count").alias("n"))


def misspelt_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of player, team and arena names that differ by one or two letters, with the rows that carry each.

    The rarer name of a pair is likelier to be wrong.
    """
    arenas = spark.read.parquet(f"{data_dir.rstrip('/')}/arenas.parquet")
    people, places = ("firstName", "lastName"), ("teamCity", "teamName")
    names = cut_lineage(count_names([
        *(("player", read_drops(spark, data_dir, t).select(*people)) for t in ("players", "player_statistics")),
        *(("team", read_drops(spark, data_dir, t).select(*places)) for t in ("team_histories", "team_statistics")),
        ("arena", arenas.select(F.col("name").alias("first"), F.lit("").alias("last"))),
    ]))
    found = near_texts(names.select("kind", "text"))
    for side in "ab":
        found = found.join(names.select("kind", F.col("text").alias(side), F.col("n").alias(f"rows_{side}")), ["kind", side])
    return found.select("kind", F.col("a").alias("name_a"), F.col("b").alias("name_b"), "distance", "rows_a", "rows_b")
