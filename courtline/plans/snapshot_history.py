"""One lasting raw table of all landed snapshots, although their headers change from day to day.

Sources add, drop, move and respell columns.  Snapshots are grouped by their header line, each group is read
with its own header, and the groups are joined by column name, whatever the case of the letters.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.plans.staging import LOAD_DATE
from courtline.sources.catalog import Warehouse, replace_table, table_scan
from courtline.sources.landing import csv_scan, landing_path


def _load_date(path: Column, csv_name: str) -> Column:
    """The day of a snapshot file, named by the folder that holds the snapshot."""
    return F.to_date(F.regexp_extract(path, rf"/(\d{{8}})/{csv_name}\.csv", 1), "yyyyMMdd")


def snapshot_headers(spark: SparkSession, landing_root: str, csv_name: str) -> DataFrame:
    """(dwh_date, header) of every landed snapshot; parts of one snapshot that disagree give a row each.

    The header is a file's first line, so only the block that starts each file is looked at.
    """
    lines = spark.read.text(f"{landing_root.rstrip('/')}/[0-9]*/{csv_name}.csv").select(
        "value", F.monotonically_increasing_id().alias("place"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return first.select(_load_date(F.col("file"), csv_name).alias(LOAD_DATE), "header").distinct()


def column_changes(spark: SparkSession, headers: Sequence[tuple]) -> DataFrame:
    """(dwh_date, column_name, change) for every column that a day's header adds or drops against the day before it.

    Names are in lower case; the first day adds all its columns.
    """
    rows = [(day, [name.lower() for name in names]) for day, names in headers]
    days = spark.createDataFrame(rows, f"{LOAD_DATE} date, names array<string>")
    # One row per day: the calendar bounds the window.
    before = F.coalesce(F.lag("names").over(Window.orderBy(LOAD_DATE)), F.array().cast("array<string>"))

    def only_in(names: str, others: str, change: str) -> Column:
        return F.transform(F.array_except(names, others), lambda name: F.struct(name.alias("column_name"), F.lit(change).alias("change")))

    changes = F.concat(only_in("names", "before", "added"), only_in("before", "names", "dropped"))
    return days.withColumn("before", before).select(LOAD_DATE, F.inline(changes))


def load_snapshot_history(
    spark: SparkSession, wh: Warehouse, landing_root: str, csv_name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Load every landed snapshot into the raw table `<csv_name>_history`; returns the table.

    All values stay text, and a column that a day's header lacks is NULL on that day.  `columns` fixes the order and
    spelling of known columns; others follow as the earliest header that has them spells them.  The table
    `<csv_name>_columns` tells which columns came and went on which day.  A header that names a column twice, or
    parts of one snapshot with different headers, raise ValueError before anything is written.
    """
    headers = [(day, next(csv.reader([header], escapechar="\\"))) for day, header in snapshot_headers(spark, landing_root, csv_name).collect()]
    headers.sort()
    if len({day for day, _ in headers}) < len(headers):
        raise ValueError(f"a snapshot of {csv_name} has parts with different headers")
    spelling = {name.lower(): name for name in columns}
    days_of: dict[tuple[str, ...], list] = {}
    for day, names in headers:
        if len({name.lower() for name in names}) < len(names):
            raise ValueError(f"the header of {csv_name} on {day} names a column twice")
        for name in names:
            spelling.setdefault(name.lower(), name)
        days_of.setdefault(tuple(names), []).append(day)

    def read(names: tuple[str, ...], days: list) -> DataFrame:
        quoted = {name.lower(): f"`{name.replace('`', '``')}`" for name in names}
        paths = [landing_path(landing_root, day, csv_name) for day in days]
        rows = csv_scan(spark, paths, ", ".join(f"{name} string" for name in quoted.values()))
        values = [(F.col(quoted[key]) if key in quoted else F.lit(None).cast("string")).alias(name) for key, name in spelling.items()]
        return rows.select(*values, _load_date(F.col("_metadata.file_path"), csv_name).alias(LOAD_DATE))

    rows = reduce(DataFrame.unionByName, [read(names, days) for names, days in days_of.items()])
    for table, content in ((f"{csv_name}_columns", column_changes(spark, headers)), (f"{csv_name}_history", rows)):
        replace_table(content, wh.raw, table, wh.path(wh.raw, table), date_folders=False)
    return table_scan(spark, wh.raw, f"{csv_name}_history")
