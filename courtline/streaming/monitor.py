"""Streaming drop monitor and event-time windowed line counts.

Drop monitor: one report row per drop date: lines, distinct games and players, lines more
than a week late, and undated lines.  A snapshot is complete when its folder appears, so its row
is final and is appended once, in the batch that reads it.

Windowed counts: box-score lines per game-date window, with a watermark on game time so
rows arriving after it are dropped.  Every batch stores the windows it changed, and the
newest count of a window is the current one.

Batches store their rows under their own id; one that runs again replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import to_date
from courtline.session import run_dir
from courtline.sources.drops import DROP_DATE, read_drops
from courtline.streaming.drops import LOAD_DATE, land_in_chunks, read_batches, snapshot_stream, write_batch

REPORT_SCHEMA = "drop_date date, lines bigint, games bigint, players bigint, late_lines bigint, undated_lines bigint"
# A line is late when its game date is more than this many days before its drop.
LATE_AFTER_DAYS = 7


def drop_figures(batch: DataFrame) -> DataFrame:
    """One report row per drop in a batch of landed lines."""
    d = to_date("gameDate")
    return batch.groupBy(F.col(LOAD_DATE).alias(DROP_DATE)).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("gameId").alias("games"),
        F.countDistinct("personId").alias("players"),
        F.count(F.when(F.datediff(F.col(LOAD_DATE), d) > LATE_AFTER_DAYS, 1)).alias("late_lines"),
        F.count(F.when(d.isNull(), 1)).alias("undated_lines"),
    )


def run_drop_monitor(spark: SparkSession, landing_root: str, state_root: str) -> DataFrame:
    """Append a report row for every drop landed since the last run, then stop."""
    query = (
        snapshot_stream(spark, landing_root)
        .writeStream.foreachBatch(lambda batch, batch_id: write_batch(drop_figures(batch), f"{state_root}/report", batch_id))
        .option("checkpointLocation", f"{state_root}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_batches(spark, f"{state_root}/report", REPORT_SCHEMA).drop("batch")


def streaming_drop_monitor_job(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Per-drop size, games, players and lateness after streaming every drop."""
    root = run_dir(spark, "monitor")
    drops = read_drops(spark, data_dir, "player_statistics")
    report = None
    for _ in land_in_chunks(spark, drops, f"{root}/landing", runs):
        report = run_drop_monitor(spark, f"{root}/landing", f"{root}/state")
    return report


# Window length and allowed lateness, in game time.
WINDOW = "7 days"
WATERMARK = "30 days"


def run_windowed_counts(spark: SparkSession, landing_root: str, state_root: str) -> DataFrame:
    """Count lines per game-date window, those still open included, then stop."""
    game_ts = F.to_timestamp(to_date("gameDate"))
    counted = (
        snapshot_stream(spark, landing_root)
        .withColumn("game_time", game_ts)
        .where(F.col("game_time").isNotNull())
        .withWatermark("game_time", WATERMARK)
        .groupBy(F.window("game_time", WINDOW))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            F.to_date(F.col("window.start")).alias("window_start"),
            F.to_date(F.col("window.end")).alias("window_end"),
            "lines",
        )
    )
    query = (
        counted.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{state_root}/windows", batch_id))
        .option("checkpointLocation", f"{state_root}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    counts = read_batches(spark, f"{state_root}/windows", "window_start date, window_end date, lines bigint")
    newest = counts.groupBy("window_start", "window_end").agg(F.max(F.struct("batch", "lines")).alias("_v"))
    return newest.select("window_start", "window_end", F.col("_v.lines").alias("lines"))


def streaming_windowed_game_counts_job(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Lines per week of game dates, counted as drops stream in; late rows dropped."""
    root = run_dir(spark, "windows")
    drops = read_drops(spark, data_dir, "player_statistics")
    out = None
    for _ in land_in_chunks(spark, drops, f"{root}/landing", runs):
        out = run_windowed_counts(spark, f"{root}/landing", f"{root}/state")
    return out


def _drop_monitor_sql() -> str:
    from courtline.functions import sqltext as S

    d = S.dt("gameDate")
    return f"""
SELECT drop_date, count(*) AS lines, count(DISTINCT gameId) AS games, count(DISTINCT personId) AS players,
       count(CASE WHEN drop_date - {d} > {LATE_AFTER_DAYS} THEN 1 END) AS late_lines,
       count(CASE WHEN {d} IS NULL THEN 1 END) AS undated_lines
FROM player_statistics GROUP BY drop_date
"""


# The report once every drop has streamed in, as DuckDB SQL over the source table.
STREAMING_DROP_MONITOR_SQL = _drop_monitor_sql()
