"""Which source tables failed to deliver a day's snapshot, reported while the snapshots stream in.

Every table is due on every day between the first and the last drop of any table.  A day that a
table lacks is reported in the micro-batch that shows it, and withdrawn in the one that
brings it late.  Each batch keeps the days it delivered and the reports it made under its own id; reports
follow from the deliveries alone, so a batch that runs again after a failure writes the same ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.session import run_dir
from courtline.sources.drops import CSV_NAMES, DROP_DATE, read_drops
from courtline.streaming.drops import append_in_ranges, feed_stream, read_batches, write_batch

DELIVERY_SCHEMA = "table_name string, day date"
REPORT_SCHEMA = "table_name string, day date, missing boolean"


def missing_days(delivered: DataFrame) -> DataFrame:
    """(table_name, day) that no delivery covers; bounded by the calendar, not by the drops."""
    period = delivered.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    due = period.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.explode(F.array(*map(F.lit, CSV_NAMES.values()))).alias("table_name"), "day"
    )
    return due.join(delivered.select("table_name", "day"), ["table_name", "day"], "left_anti")


def report_batch(batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Store a batch's deliveries, and what they change about the missing days."""
    spark = batch.sparkSession
    write_batch(batch.distinct().coalesce(1), f"{state_root}/deliveries", batch_id)
    delivered = read_batches(spark, f"{state_root}/deliveries", DELIVERY_SCHEMA)
    now = missing_days(delivered.where(F.col("batch") <= batch_id))
    before = missing_days(delivered.where(F.col("batch") < batch_id))
    reported = now.join(before, ["table_name", "day"], "left_anti").withColumn("missing", F.lit(True))
    withdrawn = before.join(now, ["table_name", "day"], "left_anti").withColumn("missing", F.lit(False))
    write_batch(reported.unionByName(withdrawn).coalesce(1), f"{state_root}/reports", batch_id)


def run_delivery_reports(spark: SparkSession, feed_root: str, state_root: str) -> None:
    """Report on everything that has arrived since the last run, then stop."""
    streams = [
        feed_stream(spark, feed_root, table).select(F.lit(name).alias("table_name"), F.col(DROP_DATE).alias("day"))
        for table, name in CSV_NAMES.items()
    ]
    query = (
        reduce(DataFrame.union, streams)
        .writeStream.foreachBatch(lambda batch, batch_id: report_batch(batch, batch_id, state_root))
        .option("checkpointLocation", f"{state_root}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def missing_snapshots(spark: SparkSession, state_root: str) -> DataFrame:
    """The reports that still stand, as unbroken runs of days: (table_name, first_missing, last_missing, days)."""
    reports = read_batches(spark, f"{state_root}/reports", REPORT_SCHEMA)
    standing = reports.groupBy("table_name", "day").agg(F.max_by("missing", "batch").alias("missing")).where("missing")
    place = F.row_number().over(Window.partitionBy("table_name").orderBy("day"))
    return standing.select("table_name", "day", F.date_sub("day", place).alias("run")).groupBy("table_name", "run").agg(
        F.min("day").alias("first_missing"), F.max("day").alias("last_missing"), F.count("*").cast("int").alias("days")
    ).drop("run")


def streaming_missing_snapshots_job(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """The days on which a source table was not delivered, after streaming in every drop."""
    root = run_dir(spark, "deliveries")
    tables = {t: read_drops(spark, data_dir, t) for t in CSV_NAMES}
    for _ in append_in_ranges(spark, tables, f"{root}/feed", runs):
        run_delivery_reports(spark, f"{root}/feed", f"{root}/state")
    return missing_snapshots(spark, f"{root}/state")


_DELIVERED = " UNION ".join(f"SELECT '{name}' AS table_name, drop_date FROM {table}" for table, name in CSV_NAMES.items())
#: The result once everything has arrived, as DuckDB SQL over the source tables.
STREAMING_MISSING_SNAPSHOTS_SQL = f"""
WITH delivered AS ({_DELIVERED}),
due AS (SELECT name AS table_name, CAST(day AS DATE) AS day
        FROM (SELECT unnest(generate_series(min(drop_date), max(drop_date), INTERVAL 1 DAY)) AS day FROM delivered),
             (SELECT unnest({list(CSV_NAMES.values())}) AS name)),
missing AS (SELECT table_name, day, day - CAST(row_number() OVER (PARTITION BY table_name ORDER BY day) AS INTEGER) AS run
            FROM due WHERE (table_name, day) NOT IN (SELECT (table_name, drop_date) FROM delivered))
SELECT table_name, min(day) AS first_missing, max(day) AS last_missing, CAST(count(*) AS INTEGER) AS days
FROM missing GROUP BY table_name, run
"""
