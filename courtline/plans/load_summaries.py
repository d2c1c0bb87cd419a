"""One small summary per load date that answers questions about any range of dates.

A summary holds the day's number of lines and two mergeable sketches: one of the players (HyperLogLog) and
one of the points (KLL).  A range is answered by merging its days' summaries, so old
drops are never read again, and a day that is loaded again replaces its own summary alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import to_int
from courtline.operators.current import UNKNOWN_PERSON
from courtline.session import run_dir
from courtline.sources.drops import DROP_DATE, read_drops

#: Standard error of the players about 1.1 %; rank error of the points well under 1 %.
PLAYERS_LOG_SIZE = 13
POINTS_SIZE = 800
RANGE_DAYS = 28
SUMMARY_SCHEMA = f"lines bigint, players binary, points binary, {DROP_DATE} date"


def summarise_days(player_statistics: DataFrame, path: str) -> None:
    """Write the summary of every load date among the lines, replacing only those dates' summaries.

    Lines of unidentified players and lines without readable points do not count.
    """
    points = to_int("points")
    lines = player_statistics.where((F.col("personId") != UNKNOWN_PERSON) & points.isNotNull())
    summaries = lines.groupBy(DROP_DATE).agg(
        F.count("*").alias("lines"), F.hll_sketch_agg("personId", PLAYERS_LOG_SIZE).alias("players"),
        F.kll_sketch_agg_bigint(points.cast("bigint"), POINTS_SIZE).alias("points"),
    )
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DROP_DATE).parquet(path)


def estimate_ranges(ranges: DataFrame, path: str) -> DataFrame:
    """Lines, distinct players, median and 90th percentile of points for ranges (range_start, range_end), both included."""
    spark = ranges.sparkSession
    ranges = ranges.select("range_start", "range_end").distinct()
    days = ranges.select("*", F.explode(F.sequence("range_start", "range_end")).alias(DROP_DATE))
    merged = days.join(spark.read.schema(SUMMARY_SCHEMA).parquet(path), DROP_DATE).groupBy("range_start", "range_end").agg(
        F.sum("lines").alias("lines"), F.hll_union_agg("players").alias("players"), F.kll_merge_agg_bigint("points", POINTS_SIZE).alias("points")
    )
    quantile = {f"q{p}": F.kll_sketch_get_quantile_bigint("points", F.lit(p / 100)).cast("int").alias(f"q{p}") for p in (50, 90)}
    return ranges.join(merged, ["range_start", "range_end"], "left").select(
        "range_start", "range_end", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce(F.hll_sketch_estimate("players").cast("double"), F.lit(0.0)).alias("players_estimate"), *quantile.values(),
    )


def load_range_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates for the 28 days that end on each load date."""
    path = f"{run_dir(spark, 'summaries')}/days"
    lines = read_drops(spark, data_dir, "player_statistics")
    summarise_days(lines, path)
    ranges = lines.select(F.date_sub(DROP_DATE, RANGE_DAYS - 1).alias("range_start"), F.col(DROP_DATE).alias("range_end"))
    return estimate_ranges(ranges, path)
