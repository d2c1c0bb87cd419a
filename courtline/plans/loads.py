"""Layer loads: landed CSV -> raw -> staging -> prod, for one load date or many.

* `load_raw`: one table's landed snapshot of a date into the raw layer, as text, stamped
  with the date; the raw table is replaced whole and holds only that date.
* `load_staging`: one staging transform of the raw rows of a date; replaced whole.
* `load_prod`: one date of a staging table upserted by key into its prod table, which
  accumulates.  The first load writes the rows as they are; later loads check the key
  cardinality first and leave the table unchanged when the upsert would be ambiguous.
* `daily_load`: a date through all three layers for all tables, in one session.
* `backfill`: many dates.  The prod tables after replaying the dates one by one are
  computed in one pass (`courtline.operators.replay`), then the last date runs through
  `daily_load`, which leaves raw and staging exactly as the one-by-one replay would.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

from courtline.operators.merge import UpsertConflict, conflict_keys, merge_upsert
from courtline.operators.replay import ReplayResult, replay_latest, replay_upserts
from courtline.plans.staging import (
    LOAD_DATE,
    SPECS,
    STAR_TABLES,
    TableSpec,
    filter_load_date,
    stamp_load_date,
)
from courtline.session import cut_lineage
from courtline.sources.catalog import (
    Warehouse,
    attach_table,
    ensure_namespace,
    overwrite_partitions,
    replace_table,
    table_exists,
    table_scan,
)
from courtline.sources.drops import CSV_NAMES, DROP_DATE, SOURCE_COLUMNS
from courtline.sources.landing import (
    csv_scan,
    land_all_days,
    landing_path,
    landing_scan,
    landing_write,
    parse_load_date,
    path_exists,
)

# Number of rows a raw load shows as a preview of the landed snapshot.
PREVIEW_ROWS = 20


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to n rows of a snapshot for a quick look; which rows is unspecified."""
    return df.limit(n)


def land_drop(drops: DataFrame, root: str, load_date: str, source: str) -> tuple[str, DataFrame]:
    """Publish one day's drop of a source table as its dated CSV snapshot.

    Returns the snapshot path and the rows written (the drop's rows, drop_date removed).
    A day without rows gives a header-only snapshot.
    """
    day = parse_load_date(load_date)
    rows = drops.where(F.col(DROP_DATE) == F.lit(day.isoformat()).cast("date")).drop(DROP_DATE)
    return landing_write(rows, root, day.isoformat(), CSV_NAMES[source]), rows


def land_report(spark: SparkSession, landed: list[tuple[str, str, str]]) -> DataFrame:
    """One row per snapshot written: table_name, drop_date, rows read back, path."""
    frames = []
    for csv_name, load_date, path in landed:
        frames.append(
            csv_scan(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(csv_name).alias("table_name"),
                F.lit(load_date).cast("date").alias("drop_date"),
                F.col("rows"),
                F.lit(path).alias("path"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_raw(
    spark: SparkSession, wh: Warehouse, landing_root: str, load_date: str, csv_name: str,
    show_preview: bool = True,
) -> DataFrame:
    """Load one day's landed snapshot into the raw table `<raw>.<csv_name>`.

    The date is validated before anything is read; a missing snapshot raises and leaves
    the table unchanged.  Column names come from the header and every value stays text.
    """
    day = parse_load_date(load_date)
    landed = landing_scan(spark, landing_root, day.isoformat(), csv_name)
    if show_preview:
        preview(landed).show(PREVIEW_ROWS, truncate=False)
    ensure_namespace(spark, wh.raw)
    raw = stamp_load_date(landed, day.isoformat())
    replace_table(raw, wh.raw, csv_name, wh.path(wh.raw, csv_name))
    return table_scan(spark, wh.raw, csv_name)


def load_staging(spark: SparkSession, wh: Warehouse, load_date: str, spec: TableSpec) -> DataFrame:
    """Stage one table for a date: the transform of the raw rows of that date."""
    day = parse_load_date(load_date)
    raw = filter_load_date(table_scan(spark, wh.raw, spec.csv_name), day.isoformat())
    staged = spec.transform(raw)
    replace_table(staged, wh.staging, spec.staging_table, wh.path(wh.staging, spec.staging_table))
    return table_scan(spark, wh.staging, spec.staging_table)


def run_custom_staging(
    spark: SparkSession, wh: Warehouse, load_date: str, sql: str, source_table: str, target_table: str
) -> DataFrame:
    """Run a caller's SQL over a raw table for a date and write its result to staging.

    The SQL names the raw table as `IDENTIFIER(:source_table)` and the date as
    `:dwh_date`; both are bound as parameters, never pasted into the text.  The result
    must carry a `dwh_date` column, the partition column of every layer table.
    """
    day = parse_load_date(load_date)
    result = spark.sql(
        sql,
        args={"source_table": f"{wh.raw}.{source_table}", "dwh_date": day},
    )
    if LOAD_DATE not in result.columns:
        raise ValueError("a staging query must return a dwh_date column")
    replace_table(result, wh.staging, target_table, wh.path(wh.staging, target_table))
    return table_scan(spark, wh.staging, target_table)


def _prod_schema(spark: SparkSession, wh: Warehouse, spec: TableSpec) -> StructType:
    return table_scan(spark, wh.staging, spec.staging_table).schema


def conflict_table(wh: Warehouse, spec: TableSpec) -> str:
    """Name of the table that lists every refused key of a prod table by load date."""
    return f"{wh.prod}.{spec.prod_table}_conflicts"


def report_conflicts(conflicts: DataFrame, wh: Warehouse, spec: TableSpec) -> DataFrame:
    """Write conflicting keys (dwh_date, key, source_rows), replacing their own dates' rows.

    Returns the whole report, so that no key is cut off, however many there are.
    """
    spark = conflicts.sparkSession
    path = wh.path(wh.prod, f"{spec.prod_table}_conflicts")
    conflicts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_DATE).parquet(path)
    schema = StructType([*(f for f in conflicts.schema if f.name != LOAD_DATE), conflicts.schema[LOAD_DATE]])
    attach_table(spark, wh.prod, f"{spec.prod_table}_conflicts", path, schema)
    spark.catalog.recoverPartitions(conflict_table(wh, spec))
    return spark.read.schema(schema).parquet(path)


def load_prod(
    spark: SparkSession, wh: Warehouse, load_date: str, spec: TableSpec,
    tie_break: list[str] | None = None,
) -> int:
    """Upsert one date of a staging table into its prod table by the spec's key.

    The first load (no data at the table's path) writes the rows with no key check.
    Later loads raise `UpsertConflict` when a key repeats in the source and exists in the
    target, before anything is written.  With `tie_break`, the source first keeps one row
    per key, the greatest by those columns, so no load can conflict.  A table whose data
    outlived the session catalog is reattached from its path first.  Returns the number
    of source rows.
    """
    day = parse_load_date(load_date)
    source = filter_load_date(table_scan(spark, wh.staging, spec.staging_table), day.isoformat())
    if tie_break:
        source = replay_latest(source, spec.key, tie_break)
    name, path = spec.prod_table, wh.path(wh.prod, spec.prod_table)
    ensure_namespace(spark, wh.prod)
    had_data = attach_table(spark, wh.prod, name, path, source.schema)
    source_rows = source.count()
    if not had_data:
        replace_table(source, wh.prod, name, path)
        return source_rows
    if source_rows == 0:
        return 0
    target = table_scan(spark, wh.prod, name)
    clashes = conflict_keys(source, target, spec.key).select(F.lit(day).alias(LOAD_DATE), spec.key, "source_rows")
    clashes = cut_lineage(clashes)
    refused = clashes.count()
    if refused:
        report_conflicts(clashes, wh, spec)
        raise UpsertConflict(f"{wh.prod}.{name}", refused, conflict_table(wh, spec))
    affected = affected_dates(target, source, spec.key) | {day}
    current = target.where(F.col(LOAD_DATE).isin(sorted(affected)))
    merged = merge_upsert(current, source, spec.key)
    overwrite_partitions(merged, wh.prod, name, path, affected, wh.scratch_path(name))
    return source_rows


def affected_dates(target: DataFrame, source: DataFrame, key: str) -> set:
    """Load dates of the target partitions holding a key of the source.

    Only these partitions (and the source's own dates) change in an upsert; every matched
    key lives in one of them.  The result is one value per calendar day at most.
    """
    keys = source.select(key).where(F.col(key).isNotNull()).distinct()
    dates = target.select(key, LOAD_DATE).join(keys, key, "left_semi").select(LOAD_DATE).distinct()
    return {r[0] for r in dates.collect()}


@dataclass
class LoadReport:
    """Rows of every table written by a daily load, and the prod tables that failed."""

    counts: DataFrame
    failures: dict = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return not self.failures


def daily_load(spark: SparkSession, wh: Warehouse, landing_root: str, load_date: str) -> LoadReport:
    """Take one load date through raw, staging and prod for all five source tables.

    Checks that all five snapshots exist before writing anything.  Raw and staging stop at
    the first failure; the four prod upserts are independent, so a failing table stays
    unchanged while the others proceed, and the report names the failures.
    """
    day = parse_load_date(load_date).isoformat()
    missing = [
        landing_path(landing_root, day, n)
        for n in CSV_NAMES.values()
        if not path_exists(spark, landing_path(landing_root, day, n))
    ]
    if missing:
        raise FileNotFoundError(f"snapshots missing for {day}: {missing}")
    counts: list[tuple[str, str]] = []
    for csv_name in CSV_NAMES.values():
        load_raw(spark, wh, landing_root, day, csv_name, show_preview=False)
        counts.append(("raw", wh.raw, csv_name))
    for spec in STAR_TABLES:
        load_staging(spark, wh, day, spec)
        counts.append(("staging", wh.staging, spec.staging_table))
    failures = {}
    for spec in STAR_TABLES:
        try:
            load_prod(spark, wh, day, spec)
        except UpsertConflict as err:
            failures[spec.prod_table] = err.report
        counts.append(("prod", wh.prod, spec.prod_table))
    frames = [
        table_scan(spark, ns, t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), F.col("rows")
        )
        for layer, ns, t in counts
        if table_exists(spark, ns, t)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return LoadReport(counts=out, failures=failures)


def plan_replay(
    spark: SparkSession, wh: Warehouse, staged_days: DataFrame, spec: TableSpec,
    tie_break: list[str] | None = None, checkpoint=None,
) -> tuple[ReplayResult, set | None]:
    """What upserting each date of `staged_days` in turn leaves, without writing the prod table.

    Builds on the prod table's current content when it has any (reattached from its path
    if the catalog forgot it); then only the returned load dates change and the result
    holds only them.  A first load has no such dates and the result is the whole table.
    """
    name, path = spec.prod_table, wh.path(wh.prod, spec.prod_table)
    ensure_namespace(spark, wh.prod)
    had_data = attach_table(spark, wh.prod, name, path, staged_days.schema)
    initial = changed = None
    if had_data:
        # Only target partitions holding a replayed key, and the replayed dates, can change.
        target = table_scan(spark, wh.prod, name)
        days = {r[0] for r in staged_days.select(LOAD_DATE).distinct().collect()}
        changed = affected_dates(target, staged_days, spec.key) | days
        initial = target.where(F.col(LOAD_DATE).isin(sorted(changed)))
    if tie_break:
        table = replay_latest(staged_days, spec.key, tie_break, initial=initial)
        result = ReplayResult(table=table, failed_dates=[], conflicts=None)
    else:
        result = replay_upserts(staged_days, spec.key, initial=initial, checkpoint=checkpoint)
    if result.failed_dates:
        result.conflicts = report_conflicts(result.conflicts, wh, spec)
    return result, changed


def replay_prod(
    spark: SparkSession, wh: Warehouse, staged_days: DataFrame, spec: TableSpec,
    tie_break: list[str] | None = None, checkpoint=None,
) -> ReplayResult:
    """Write the prod table as upserting each date of `staged_days` in turn would leave it."""
    name, path = spec.prod_table, wh.path(wh.prod, spec.prod_table)
    result, changed = plan_replay(spark, wh, staged_days, spec, tie_break, checkpoint)
    if changed is not None:
        overwrite_partitions(result.table, wh.prod, name, path, changed, wh.scratch_path(name))
    else:
        replace_table(result.table, wh.prod, name, path, cluster=True)
    result.table = table_scan(spark, wh.prod, name)
    return result


def stage_days(drops: DataFrame, spec: TableSpec, until: dt.date | None = None) -> DataFrame:
    """Staged rows of every drop (optionally of drops before `until`), each on its own date."""
    rows = drops
    if until is not None:
        rows = rows.where(F.col(DROP_DATE) < F.lit(until.isoformat()).cast("date"))
    return spec.transform(rows.withColumnRenamed(DROP_DATE, LOAD_DATE))


def all_drop_dates(tables: dict[str, DataFrame]) -> list[dt.date]:
    """Every date with a drop of any table, ascending (one row per calendar day)."""
    dates = None
    for df in tables.values():
        d = df.select(DROP_DATE).distinct()
        dates = d if dates is None else dates.unionByName(d)
    return sorted(r[0] for r in dates.distinct().collect())


def land_day(spark: SparkSession, tables: dict[str, DataFrame], root: str, load_date: str) -> list:
    """Land all five tables' drops of a date; a table without rows gets an empty snapshot."""
    return [
        (CSV_NAMES[src], load_date, land_drop(df, root, load_date, src)[0])
        for src, df in tables.items()
    ]


def load_raw_days(spark: SparkSession, wh: Warehouse, landing_root: str, source: str, dates: list[dt.date]) -> DataFrame:
    """Load the landed snapshots of many dates into a raw table, each stamped with its own date."""
    name = CSV_NAMES[source]
    schema = ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS[source])
    landed = csv_scan(spark, f"{landing_root.rstrip('/')}/*/{name}.csv", schema)
    day = F.to_date(F.regexp_extract("_metadata.file_path", r"/([0-9]{8})/[^/]+\.csv(/|$)", 1), "yyyyMMdd")
    days = landed.withColumn(LOAD_DATE, day).where(F.col(LOAD_DATE).between(F.lit(dates[0]), F.lit(dates[-1])))
    replace_table(days, wh.raw, name, wh.path(wh.raw, name), cluster=True, date_folders=False)
    return table_scan(spark, wh.raw, name)


def backfill(
    spark: SparkSession, wh: Warehouse, landing_root: str, tables: dict[str, DataFrame],
    first: dt.date | None = None, last: dt.date | None = None, checkpoint=None,
) -> LoadReport:
    """Replay every drop date in [first, last] in ascending order through the daily load.

    All dates but the last go through every layer together: each date's snapshot is landed,
    then loaded raw, staged, and applied to prod in date order in one pass, all tables side by side.  The last date
    then runs through `daily_load`, which replaces raw and staging and so leaves every
    layer as replaying the dates one by one would.  Failing prod dates do not stop
    the replay; they are reported.
    """
    dates = [d for d in all_drop_dates(tables) if (first is None or d >= first) and (last is None or d <= last)]
    if not dates:
        raise ValueError("no drop dates in the range")
    final = dates[-1]
    specs = {spec.csv_name: spec for spec in STAR_TABLES}

    def load_earlier(source: str) -> tuple[TableSpec | None, list]:
        """One source table's dates but the last through all layers; its failed prod dates."""
        name = CSV_NAMES[source]
        spec = specs.get(name)
        earlier = tables[source].where(F.col(DROP_DATE).between(F.lit(dates[0]), F.lit(final)) & (F.col(DROP_DATE) < F.lit(final)))
        if land_all_days(spark, earlier, landing_root, name).isEmpty():
            return spec, []
        raw = load_raw_days(spark, wh, landing_root, source, dates[:-1])
        if spec is None:
            return spec, []
        path = wh.path(wh.staging, spec.staging_table)
        replace_table(spec.transform(raw), wh.staging, spec.staging_table, path, cluster=True, date_folders=False)
        staged = table_scan(spark, wh.staging, spec.staging_table)
        return spec, replay_prod(spark, wh, staged, spec, checkpoint=checkpoint).failed_dates

    # The tables do not depend on each other, and much of the time goes into files rather than tasks.
    with ThreadPoolExecutor(len(tables)) as pool:
        loaded = list(pool.map(inheritable_thread_target(spark)(load_earlier), tables))
    failures = {spec.prod_table: failed for spec, failed in loaded if failed}
    land_day(spark, tables, landing_root, final.isoformat())
    report = daily_load(spark, wh, landing_root, final.isoformat())
    for t in report.failures:
        failures.setdefault(t, []).append(final)
    report.failures = failures
    return report


def prod_rows_by_date(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows of each prod table per load date present in it."""
    frames = [
        table_scan(spark, wh.prod, spec.prod_table)
        .groupBy(LOAD_DATE)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.prod_table).alias("table_name"), F.col(LOAD_DATE), F.col("rows"))
        for spec in STAR_TABLES
        if table_exists(spark, wh.prod, spec.prod_table)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


__all__ = [
    "LoadReport",
    "SPECS",
    "backfill",
    "daily_load",
    "land_day",
    "land_drop",
    "load_prod",
    "load_raw",
    "load_staging",
    "prod_rows_by_date",
    "replay_prod",
    "run_custom_staging",
]
