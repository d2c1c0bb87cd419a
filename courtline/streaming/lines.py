"""Streaming current box-score lines and running season point totals.

Each micro-batch is reduced to its newest row per (personId, gameId) and stored, with all its
columns, under the batch's id in the shared folder.  The current version of a line is the
greatest stored row of its latest drop, whatever order the files arrive in.  What a batch
changes in the season totals is stored beside it: the replaced version's points and line are
retracted, the new ones added.

The versions live in these tables, not in the executors' memory, so a long history of lines
costs disk only.  With the stream's checkpoint in the same folder, progress survives restarts,
and a batch that runs again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import season_of, to_date, to_double, to_int
from courtline.operators.current import current_lines, join_texts
from courtline.session import run_dir
from courtline.sources.drops import DROP_DATE, SOURCE_COLUMNS, read_drops
from courtline.streaming.drops import LOAD_DATE, land_in_chunks, read_batches, snapshot_stream, write_batch

KEYS = ["personId", "gameId"]
VERSIONS_SCHEMA = ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS["player_statistics"]) + f", {DROP_DATE} date"
TOTALS_SCHEMA = "personId string, season int, lines bigint, points bigint"


class LineState:
    """Line versions and changes of season totals, kept by micro-batch under one folder.

    A batch only ever writes under its own id and reads earlier ones, so running it again
    gives the same rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> DataFrame:
        """The newest row that each batch sent of a line."""
        return read_batches(self.spark, f"{self.root}/versions", VERSIONS_SCHEMA)

    @staticmethod
    def _ranked(versions: DataFrame) -> DataFrame:
        """Typed versions, each as one value `v` whose maximum is a line's current version."""
        days = versions.select(DROP_DATE, "batch").distinct().groupBy(DROP_DATE).count()
        order = [F.col(DROP_DATE)]
        if not days.where("count > 1").isEmpty():
            # Batches that share a day are told apart by the whole row, as rows of one batch are.
            order.append(join_texts([c for c in SOURCE_COLUMNS["player_statistics"] if c not in KEYS]).alias("row"))
        values = [to_int("points").alias("points"), to_double("numMinutes").alias("minutes"), season_of(to_date("gameDate")).alias("season")]
        return versions.select(*KEYS, "batch", F.struct(*order, "batch", *values).alias("v"))

    def latest(self) -> DataFrame:
        """The current version of every line."""
        newest = self._ranked(self.versions()).groupBy(*KEYS).agg(F.max("v").alias("v"))
        return newest.select(*KEYS, *[F.col(f"v.{c}").alias(c) for c in (DROP_DATE, "points", "minutes", "season")])

    def totals(self) -> DataFrame:
        """Lines and points of every player and season: the sum of all batches' changes."""
        changes = read_batches(self.spark, f"{self.root}/changes", TOTALS_SCHEMA)
        return changes.groupBy("personId", "season").agg(
            F.sum("lines").alias("lines"), F.sum("points").alias("points")
        ).where(F.col("lines") > 0)

    def apply(self, rows: DataFrame, batch_id: int, after_step=lambda step, batch_id: None) -> None:
        """Record the newest versions in one batch of rows, and what they change in the totals."""
        write_batch(current_lines(rows.withColumnRenamed(LOAD_DATE, DROP_DATE)), f"{self.root}/versions", batch_id)
        after_step("versions", batch_id)
        ranked = self._ranked(self.versions().where(F.col("batch") <= batch_id))
        replaced = ranked.groupBy(*KEYS).agg(
            F.max("v").alias("new"), F.max(F.when(F.col("batch") < batch_id, F.col("v"))).alias("old")
        ).where(F.col("new.batch") == batch_id)

        def counted(version: str, sign: int) -> F.Column:
            points = F.coalesce(F.col(f"{version}.points"), F.lit(0)).cast("bigint")
            return F.struct(F.col(f"{version}.season").alias("season"), F.lit(sign).alias("lines"), (points * sign).alias("points"))

        # The replaced versions are retracted; lines without a season do not count.
        changes = (
            replaced.select("personId", F.inline(F.array(counted("new", 1), counted("old", -1))))
            .where(F.col("season").isNotNull())
            .groupBy("personId", "season")
            .agg(F.sum("lines").alias("lines"), F.sum("points").alias("points"))
        )
        write_batch(changes, f"{self.root}/changes", batch_id)
        after_step("changes", batch_id)


def run_line_stream(spark: SparkSession, landing_root: str, state_root: str, after_step=lambda step, batch_id: None) -> LineState:
    """Process every landed snapshot not yet committed into the line state, then stop."""
    state = LineState(spark, state_root)
    query = (
        snapshot_stream(spark, landing_root)
        .writeStream.foreachBatch(lambda batch, batch_id: state.apply(batch, batch_id, after_step))
        .option("checkpointLocation", f"{state_root}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def _streamed_state(spark: SparkSession, data_dir: str, runs: int) -> LineState:
    root = run_dir(spark, "lines")
    landing = f"{root}/landing"
    drops = read_drops(spark, data_dir, "player_statistics")
    state = LineState(spark, f"{root}/state")
    for _ in land_in_chunks(spark, drops, landing, runs):
        state = run_line_stream(spark, landing, f"{root}/state")
    return state


def streaming_latest_lines_job(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Latest version of every identified line after streaming all drops in date order."""
    return _streamed_state(spark, data_dir, runs).latest().select("personId", "gameId", DROP_DATE, "points", "minutes")


def streaming_season_totals_job(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Running season point totals after streaming all drops, corrections retracted."""
    return _streamed_state(spark, data_dir, runs).totals()


def _lines_cte() -> str:
    from courtline.plans.player_stats import LINES_CTE

    return LINES_CTE


# Final results once every drop has streamed in, as DuckDB SQL over the source table.
STREAMING_LATEST_LINES_SQL = f"""
WITH {_lines_cte()}
SELECT personId, gameId, drop_date, n_points AS points, minutes FROM lines
"""

STREAMING_SEASON_TOTALS_SQL = f"""
WITH {_lines_cte()}
SELECT personId, season, count(*) AS lines, CAST(sum(coalesce(n_points, 0)) AS BIGINT) AS points
FROM lines WHERE season IS NOT NULL GROUP BY personId, season
"""
