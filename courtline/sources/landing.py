"""Dated CSV landing snapshots: `<root>/<yyyyMMdd>/<Name>.csv`.

A snapshot is published with Spark's CSV writer, so `<Name>.csv` is a directory of part
files; readers accept that or a plain file.  Values keep surrounding blanks, quotes,
commas, line breaks and Unicode; NULL is written as an empty field and an empty text
reads back as NULL, as the raw layer expects.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DATE_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}$")

# Writer options that keep every value as it is when read back with CSV_READ_OPTIONS.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def parse_load_date(text: str) -> dt.date:
    """Validate a load date given as `yyyy-MM-dd` text; anything else raises ValueError."""
    if not isinstance(text, str) or not _DATE_TEXT.match(text):
        raise ValueError(f"load date must be yyyy-MM-dd text, got {text!r}")
    return dt.date.fromisoformat(text)


def landing_path(root: str, load_date: str | dt.date, csv_name: str) -> str:
    """`<root>/<yyyyMMdd>/<csv_name>.csv` for a load date."""
    day = load_date if isinstance(load_date, dt.date) else parse_load_date(load_date)
    return f"{root.rstrip('/')}/{day.strftime('%Y%m%d')}/{csv_name}.csv"


def csv_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a header CSV with every column as text; empty fields become NULL.

    A given schema saves reading the header first; a header that differs from it is an error.
    """
    reader = spark.read.schema(schema).option("enforceSchema", False) if schema else spark.read
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at a Hadoop-filesystem path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def landing_scan(spark: SparkSession, root: str, load_date: str, csv_name: str) -> DataFrame:
    """One table's snapshot for one day.  A missing snapshot raises FileNotFoundError."""
    path = landing_path(root, load_date, csv_name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no landed snapshot at {path}")
    return csv_scan(spark, path)


def landing_write(df: DataFrame, root: str, load_date: str, csv_name: str) -> str:
    """Publish rows as that day's header CSV snapshot, replacing an earlier one.

    Returns the snapshot path.  An empty DataFrame gives a header-only snapshot.
    """
    path = landing_path(root, load_date, csv_name)
    writer = df.write.mode("overwrite")
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path


def land_all_days(
    spark: SparkSession, drops: DataFrame, root: str, csv_name: str, date_col: str = "drop_date"
) -> DataFrame:
    """Publish every drop of a table as its own dated snapshot with one Spark job.

    The rows are written once, partitioned by landing day, and each day's folder of part
    files is then moved to `<root>/<yyyyMMdd>/<csv_name>.csv`.  Moving a folder is a
    metadata operation on HDFS-like filesystems, so landing a thousand days costs one
    distributed write instead of a thousand small jobs.  Days already landed are refused
    rather than replaced; `landing_write` replaces a single day.  Returns the landed days.
    """
    day_col = "landing_day"
    staged = f"{root.rstrip('/')}/_landing_{csv_name}"
    out = drops.withColumn(day_col, F.date_format(F.col(date_col), "yyyyMMdd")).drop(date_col)
    # Each task then holds few days, so the files number about tasks + days.
    out = out.repartitionByRange(F.col(day_col), F.xxhash64(*out.columns))
    writer = out.write.mode("overwrite").partitionBy(day_col)
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(staged)

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(staged)
    fs = base.getFileSystem(conf)
    moves = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(day_col + "="):
            continue
        day = name.split("=", 1)[1]
        target = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{day}/{csv_name}.csv")
        if fs.exists(target):
            raise FileExistsError(
                f"{target} is already landed; land a single day with landing_write to replace it"
            )
        moves.append((day, status.getPath(), target))
    for _, source, target in moves:
        fs.mkdirs(target.getParent())
        fs.rename(source, target)
    return spark.createDataFrame(
        [(dt.datetime.strptime(d, "%Y%m%d").date(),) for d in sorted(m[0] for m in moves)], "load_date date"
    )
