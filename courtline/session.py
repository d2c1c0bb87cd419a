"""Where a job keeps the tables and scratch data it writes.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`, the same
place `DataFrame.checkpoint()` cuts lineage to.  On a cluster that setting must name a
shared filesystem; a local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spark's setting that deletes shuffle files at the end of each query.
DELETE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="courtline-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A folder unique to one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/courtline-{label}-{uuid.uuid4().hex[:12]}"


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """The rows with a key of their own in the column `name`, for joins that ids may not be fit for.

    The table is written to the shared folder, so every read gives a row the same key.
    """
    path = run_dir(df.sparkSession, "rows")
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and read it back, deleting the shuffle files that the write needed.

    They would otherwise fill the executors' disks until the driver collects its garbage.  If
    the frame is used again, Spark repeats the stages whose files are gone.
    """
    conf = df.sparkSession.conf
    before = conf.get(DELETE_SHUFFLE_FILES, "false")
    conf.set(DELETE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(DELETE_SHUFFLE_FILES, before)
    return df.sparkSession.read.parquet(path)


def never_broadcast(df: DataFrame) -> DataFrame:
    """The same rows, which a join then sorts and merges instead of sending them through the driver.

    Spark guesses a table's size from its compressed files.  For a few numbers per row that
    guess can be a hundredth of the memory that the rows need in the driver.
    """
    return df.hint("merge")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of an executor; local checkpoints would not.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def share_package_with_workers(spark: SparkSession) -> None:
    """Let Python workers import this package when it is run from a source checkout.

    Vectorised Python functions are unpickled on the workers, which must import the
    package.  An installed package needs nothing; a checkout's root is added to the
    workers' PYTHONPATH for functions created from now on.
    """
    import os

    import courtline

    root = os.path.dirname(os.path.dirname(os.path.abspath(courtline.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])
