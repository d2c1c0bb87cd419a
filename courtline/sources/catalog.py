"""Layer tables: namespaces, existence, whole-table replacement and reattachment.

Tables are catalog tables with an explicit storage path, partitioned by the load date
`dwh_date`.  The session catalog may forget a table when a session ends while its files
stay; `attach_table` registers such a table again from its path, partitions included, so
a later load never mistakes it for a first load.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.sources.landing import path_exists

LOAD_DATE = "dwh_date"


@dataclass(frozen=True)
class Warehouse:
    """Where the layer tables live: a storage root and the namespace of each layer.

    Each table is stored at `<root>/<namespace>/<table>` and registered in the session
    catalog as `<namespace>.<table>`.
    """

    root: str
    raw: str = "raw"
    staging: str = "staging"
    prod: str = "prod"
    scratch: str = field(default="_scratch")

    def path(self, namespace: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{namespace}/{table}"

    def name(self, namespace: str, table: str) -> str:
        return f"`{namespace}`.`{table}`"

    def scratch_path(self, label: str) -> str:
        return f"{self.root.rstrip('/')}/{self.scratch}/{label}-{uuid.uuid4().hex}"

    @staticmethod
    def fresh(root: str) -> "Warehouse":
        """A warehouse under `root` whose namespaces are unique to this run."""
        tag = "w" + uuid.uuid4().hex[:10]
        return Warehouse(
            root=f"{root.rstrip('/')}/{tag}",
            raw=f"{tag}_raw",
            staging=f"{tag}_staging",
            prod=f"{tag}_prod",
        )


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    """Whether the catalog knows the table (names compare case-insensitively)."""
    return spark.catalog.tableExists(f"`{namespace}`.`{table}`")


def _location(spark: SparkSession, namespace: str, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{namespace}`.`{table}`").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def _plain_path(p: str) -> str:
    return p.replace("file://", "").replace("file:", "").rstrip("/")


def _same_path(a: str | None, b: str) -> bool:
    return a is not None and _plain_path(a) == _plain_path(b)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table path holds any files besides hidden markers."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for st in fs.listStatus(hpath):
        n = st.getPath().getName()
        if not n.startswith("_") and not n.startswith("."):
            return True
    return False


def attach_table(
    spark: SparkSession, namespace: str, table: str, path: str, schema: StructType
) -> bool:
    """Make the catalog entry `<namespace>.<table>` point at the data stored at `path`.

    Registers the table from its path when the catalog does not know it (or knows it at
    another path), then recovers its `dwh_date` partitions.  Returns whether data exists
    at the path, that is whether the table already holds a load.
    """
    ensure_namespace(spark, namespace)
    exists = has_data(spark, path)
    known = table_exists(spark, namespace, table)
    if known and not _same_path(_location(spark, namespace, table), path):
        spark.sql(f"DROP TABLE `{namespace}`.`{table}`")  # external table: files stay
        known = False
    if exists and not known:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE `{namespace}`.`{table}` ({columns}) USING parquet "
            f"PARTITIONED BY (`{LOAD_DATE}`) LOCATION '{path}'"
        )
        spark.catalog.recoverPartitions(f"{namespace}.{table}")
    return exists


def cluster_by_load_date(df: DataFrame) -> DataFrame:
    """Range-partition rows by (load date, row hash) before a partitioned write.

    Each task then holds a contiguous run of dates, so a write makes about one file per
    task and date instead of one per task for every date, and the row hash splits a date
    that holds a large share of the rows across several tasks.
    """
    return df.repartitionByRange(F.col(LOAD_DATE), F.xxhash64(*[F.col(c) for c in df.columns]))


def replace_table(
    df: DataFrame, namespace: str, table: str, path: str, cluster: bool = False, date_folders: bool = True
) -> None:
    """Create or wholly replace a table partitioned by `dwh_date`; earlier dates are gone.

    `cluster` range-partitions the rows by date first, worth its shuffle when the rows
    span many load dates.  Without `date_folders` the date is a plain column, which suits a table of
    very many small dates that is read as a whole and soon replaced.  The plan writing the
    table must not read it.
    """
    spark = df.sparkSession
    if cluster:
        df = cluster_by_load_date(df)
    ensure_namespace(spark, namespace)
    if table_exists(spark, namespace, table) and not _same_path(
        _location(spark, namespace, table), path
    ):
        spark.sql(f"DROP TABLE `{namespace}`.`{table}`")  # external table: files stay
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if date_folders:
        writer = writer.partitionBy(LOAD_DATE)
    writer.saveAsTable(f"`{namespace}`.`{table}`")


def overwrite_partitions(
    df: DataFrame, namespace: str, table: str, path: str, dates, scratch: str
) -> None:
    """Replace only the given load-date partitions of a table with `df`'s rows.

    `df` holds the complete new content of those partitions and may read the table.  It
    is written to scratch first; then a dynamic partition overwrite replaces the dates it
    has rows for, and a date left without rows is overwritten empty.  Other dates are not
    touched, so a day's upsert costs the partitions it changes, not the whole table.
    """
    cluster_by_load_date(df).write.mode("overwrite").partitionBy(LOAD_DATE).parquet(scratch)
    copy_partitions(df.sparkSession, scratch, df.schema, namespace, table, path, dates)
    remove_own(df.sparkSession, scratch)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch copy that the caller has just written itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def copy_partitions(
    spark: SparkSession, prepared: str, schema: StructType, namespace: str, table: str, path: str, dates
) -> None:
    """Replace the given load dates of a table with the rows prepared at another path.

    Copying again gives the same table, so a copy that was interrupted is simply repeated.
    """
    staged = spark.read.schema(schema).parquet(prepared).select(*schema.names)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_DATE)
        .parquet(path)
    )
    present = {r[0] for r in staged.select(LOAD_DATE).distinct().collect()}
    values = StructType([f for f in schema.fields if f.name != LOAD_DATE])
    for d in sorted(set(dates) - present):
        spark.createDataFrame([], values).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{LOAD_DATE}={d}")
    if present:
        specs = " ".join(f"PARTITION (`{LOAD_DATE}` = DATE'{d}')" for d in sorted(present))
        spark.sql(f"ALTER TABLE `{namespace}`.`{table}` ADD IF NOT EXISTS {specs}")
    spark.sql(f"REFRESH TABLE `{namespace}`.`{table}`")


def table_scan(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Read a layer table by qualified name."""
    return spark.table(f"`{namespace}`.`{table}`")
