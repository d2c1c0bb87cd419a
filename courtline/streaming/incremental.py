"""Incremental prod fact load: new box-score snapshots streamed into the prod fact table.

Each micro-batch holds the snapshots landed since the last one, possibly several dates.
They are staged and upserted into `prod_games_stat` one date at a time in ascending order
(the one-pass replay applies them in that order on top of the current table).  The stream
checkpoint records which files were taken.  A batch's result is first written beside the
table and marked as prepared, then copied into it, then marked as committed.  A batch that
was stopped in between is only copied again, never computed on top of itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.plans import loads
from courtline.plans.staging import SPECS
from courtline.session import cut_lineage, run_dir
from courtline.sources.catalog import (
    LOAD_DATE,
    Warehouse,
    attach_table,
    cluster_by_load_date,
    copy_partitions,
    replace_table,
    table_scan,
)
from courtline.sources.drops import read_drops
from courtline.streaming.drops import batch_done, land_in_chunks, mark_batch, snapshot_stream


def run_incremental_load(
    spark: SparkSession, wh: Warehouse, landing_root: str, checkpoint_dir: str, after_step=lambda step, batch_id: None
) -> None:
    """Process every snapshot landed and not yet committed, then stop.

    `after_step` is called after each write of a batch ("prepared", "copied", "committed").
    """
    spec = SPECS["player_statistics"]
    prepared_marks, committed_marks = f"{checkpoint_dir}/_prepared", f"{checkpoint_dir}/_committed"
    name, path = spec.prod_table, wh.path(wh.prod, spec.prod_table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, committed_marks, batch_id):
            return
        session, folder = batch.sparkSession, f"{checkpoint_dir}/batches/{batch_id}"
        if not batch_done(spark, prepared_marks, batch_id):
            spec.transform(batch).write.mode("overwrite").parquet(f"{folder}/staged")
            staged = session.read.parquet(f"{folder}/staged")
            result, changed = loads.plan_replay(session, wh, staged, spec, checkpoint=cut_lineage)
            cluster_by_load_date(result.table).write.mode("overwrite").partitionBy(LOAD_DATE).parquet(f"{folder}/result")
            session.createDataFrame([(d,) for d in sorted(changed or ())], f"{LOAD_DATE} date").write.mode("overwrite").parquet(f"{folder}/changed")
            mark_batch(spark, prepared_marks, batch_id)
            after_step("prepared", batch_id)
        schema = session.read.parquet(f"{folder}/staged").schema
        changed = {r[0] for r in session.read.parquet(f"{folder}/changed").collect()}
        if changed:
            attach_table(session, wh.prod, name, path, schema)
            copy_partitions(session, f"{folder}/result", schema, wh.prod, name, path, changed)
        else:
            whole = session.read.schema(schema).parquet(f"{folder}/result").select(*schema.names)
            replace_table(whole, wh.prod, name, path, cluster=True)
        after_step("copied", batch_id)
        mark_batch(spark, committed_marks, batch_id)
        after_step("committed", batch_id)

    query = (
        snapshot_stream(spark, landing_root)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint_dir}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def incremental_load_job(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """The prod fact after streaming every drop in, over `runs` stop-and-restart cycles.

    Drops are landed in `runs` consecutive date ranges; after each landing the stream
    runs until the available snapshots are processed and stops, and the next run restarts
    from the same checkpoint.
    """
    root = run_dir(spark, "incremental")
    wh = Warehouse.fresh(root)
    landing = f"{root}/landing"
    drops = read_drops(spark, data_dir, "player_statistics")
    for _ in land_in_chunks(spark, drops, landing, runs):
        run_incremental_load(spark, wh, landing, f"{root}/checkpoint")
    return table_scan(spark, wh.prod, SPECS["player_statistics"].prod_table)
