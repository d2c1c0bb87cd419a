"""Warehouse jobs over the source tables: landing, raw, staging and prod loads.

Each job takes (spark, data_dir), reads the source tables under `data_dir`, writes its
layer tables in a fresh warehouse under the session's shared folder, and returns a
DataFrame.  Daily jobs run for the latest drop date of their table, the date a daily
schedule would be processing; multi-day jobs cover every drop date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import cli
from courtline.operators.merge import conflict_keys
from courtline.operators.replay import replay_upserts
from courtline.plans import loads
from courtline.plans.staging import LOAD_DATE, SPECS, STAR_TABLES, filter_load_date
from courtline.session import cut_lineage, never_broadcast, run_dir
from courtline.sources.catalog import Warehouse, table_scan
from courtline.sources.drops import CSV_NAMES, DROP_DATE, read_drops
from courtline.sources.landing import csv_scan

# Tie-break of the deduplicated team load: the greatest (name, city, natural key) wins.
TEAM_TIE_BREAK = ["team_name", "team_city", "team_number"]


def _latest_date(df: DataFrame) -> dt.date:
    return df.agg(F.max(DROP_DATE)).first()[0]


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_drops(spark, data_dir, name) for name in CSV_NAMES}


def _warehouse(spark: SparkSession, label: str) -> tuple[Warehouse, str]:
    root = run_dir(spark, label)
    return Warehouse.fresh(root), f"{root}/landing"


def land_daily_drop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all five tables' drops of the latest drop date as dated CSV snapshots."""
    tables = _tables(spark, data_dir)
    day = max(loads.all_drop_dates(tables)).isoformat()
    _, landing = _warehouse(spark, "landing")
    return loads.land_report(spark, loads.land_day(spark, tables, landing, day))


def _raw_load(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    drops = read_drops(spark, data_dir, source)
    day = _latest_date(drops).isoformat()
    wh, landing = _warehouse(spark, "raw")
    loads.land_drop(drops, landing, day, source)
    return loads.load_raw(spark, wh, landing, day, CSV_NAMES[source])


def raw_load_team_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw TeamStatistics after loading the latest landed snapshot."""
    return _raw_load(spark, data_dir, "team_statistics")


def raw_load_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw Games after loading the latest landed snapshot."""
    return _raw_load(spark, data_dir, "games")


def raw_load_player_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw PlayerStatistics after loading the latest landed snapshot."""
    return _raw_load(spark, data_dir, "player_statistics")


def raw_load_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw Players after loading the latest landed snapshot."""
    return _raw_load(spark, data_dir, "players")


def raw_load_team_histories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw TeamHistories after loading the latest landed snapshot."""
    return _raw_load(spark, data_dir, "team_histories")


def preview_landed_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to twenty rows of the latest landed box-score snapshot."""
    drops = read_drops(spark, data_dir, "player_statistics")
    day = _latest_date(drops).isoformat()
    _, landing = _warehouse(spark, "preview")
    path, _ = loads.land_drop(drops, landing, day, "player_statistics")
    return loads.preview(csv_scan(spark, path))


def _prod_upsert(spark: SparkSession, data_dir: str, source: str, tie_break=None) -> DataFrame:
    spec = SPECS[source]
    wh, _ = _warehouse(spark, "prod")
    staged = loads.stage_days(read_drops(spark, data_dir, source), spec)
    result = loads.replay_prod(spark, wh, staged, spec, tie_break=tie_break, checkpoint=cut_lineage)
    if result.failed_dates:
        print(
            f"{spec.prod_table}: {len(result.failed_dates)} load date(s) failed and were skipped; "
            f"their conflicting keys are in {loads.conflict_table(wh, spec)}"
        )
    return result.table


def prod_upsert_teams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """prod_team after upserting every day's staged teams in date order."""
    return _prod_upsert(spark, data_dir, "team_statistics")


def prod_upsert_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """prod_game after upserting every day's staged games in date order."""
    return _prod_upsert(spark, data_dir, "games")


def prod_upsert_player_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """prod_games_stat after upserting every day's staged box-score facts in date order."""
    return _prod_upsert(spark, data_dir, "player_statistics")


def prod_upsert_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """prod_player after upserting every day's staged players in date order."""
    return _prod_upsert(spark, data_dir, "players")


def prod_upsert_teams_deduped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """prod_team with one source row per key each day, chosen by name, city, natural key."""
    return _prod_upsert(spark, data_dir, "team_statistics", tie_break=TEAM_TIE_BREAK)


def prod_upsert_player_stats_deduped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """prod_games_stat with one source row per id each day: the greatest row."""
    cols = [c for c in read_drops(spark, data_dir, "player_statistics").limit(0).transform(
        lambda d: SPECS["player_statistics"].transform(d.withColumnRenamed(DROP_DATE, LOAD_DATE))
    ).columns]
    return _prod_upsert(spark, data_dir, "player_statistics", tie_break=cols)


def _target_before(spark: SparkSession, data_dir: str, source: str):
    drops = read_drops(spark, data_dir, source)
    day = _latest_date(drops)
    spec = SPECS[source]
    earlier = loads.stage_days(drops, spec, until=day)
    target = replay_upserts(earlier, spec.key, checkpoint=cut_lineage).table
    today = filter_load_date(loads.stage_days(drops, spec), day.isoformat())
    return day, spec, target, today


def upsert_conflict_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team keys that would make the latest day's prod team upsert fail."""
    _, spec, target, today = _target_before(spark, data_dir, "team_statistics")
    return conflict_keys(today, target, spec.key)


def upsert_change_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, updated and unchanged rows of the latest day's player upsert."""
    from courtline.plans.quality import upsert_change_counts

    day, spec, target, today = _target_before(spark, data_dir, "players")
    return upsert_change_counts(target, today, spec.key, day)


def daily_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every table after the daily load of the latest drop date.

    The prod tables start as every earlier date left them.
    """
    tables = _tables(spark, data_dir)
    wh, landing = _warehouse(spark, "daily")
    report = loads.backfill(spark, wh, landing, tables, checkpoint=cut_lineage)
    if report.failures:
        print(f"prod tables with failing dates: {sorted(report.failures)}")
    return report.counts


def load_commands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day with the most box-score lines loaded into an empty warehouse, one command per table."""
    tables = _tables(spark, data_dir)
    day = tables["player_statistics"].groupBy(DROP_DATE).count().orderBy(F.desc("count"), F.desc(DROP_DATE)).first()[0]
    wh, landing = _warehouse(spark, "commands")
    loads.land_day(spark, tables, landing, day.isoformat())
    for setting, value in ((cli.LANDING, landing), (cli.WAREHOUSE, wh.root), (cli.RAW_SCHEMA, wh.raw)):
        spark.conf.set(setting, value)

    def between(source_schema: str, source: str, target_schema: str, target: str) -> list[str]:
        return ["--source_schema", source_schema, "--source_table", source, "--target_schema", target_schema, "--target_table", target]

    commands = [("raw", wh.raw, name, ["--table", name]) for name in CSV_NAMES.values()]
    for s in STAR_TABLES:
        commands.append(("staging", wh.staging, s.staging_table, [
            *between(wh.raw, s.csv_name, wh.staging, s.staging_table), "--query", s.transform.__name__]))
    for s in STAR_TABLES:
        commands.append(("prod", wh.prod, s.prod_table, [*between(wh.staging, s.staging_table, wh.prod, s.prod_table), "--pk", s.key]))
    rows = []
    for layer, schema, table, arguments in commands:
        code = cli.run_command(spark, [layer, "--dwh_date", day.isoformat(), *arguments])
        rows.append((layer, table, day, code, table_scan(spark, schema, table).count()))
    return spark.createDataFrame(rows, "layer string, table_name string, dwh_date date, exit_code int, rows bigint")


def backfill_drops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prod rows per table and load date after replaying every drop date in order."""
    tables = _tables(spark, data_dir)
    wh, landing = _warehouse(spark, "backfill")
    loads.backfill(spark, wh, landing, tables, checkpoint=cut_lineage)
    return loads.prod_rows_by_date(spark, wh)


def restart_prod_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """prod_player loaded over two sessions: the second starts with an empty catalog.

    The first half of the drop dates is loaded, the catalog entry is dropped as a session
    end would lose it, and a new session loads the rest into the same storage path.
    """
    spec = SPECS["players"]
    drops = read_drops(spark, data_dir, "players")
    dates = sorted(r[0] for r in drops.select(DROP_DATE).distinct().collect())
    split = dates[len(dates) // 2]
    wh, _ = _warehouse(spark, "restart")
    first = loads.stage_days(drops.where(F.col(DROP_DATE) < F.lit(split)), spec)
    loads.replay_prod(spark, wh, first, spec, checkpoint=cut_lineage)
    spark.sql(f"DROP TABLE IF EXISTS `{wh.prod}`.`{spec.prod_table}`")
    second_session = spark.newSession()
    rest = loads.stage_days(
        read_drops(second_session, data_dir, "players").where(F.col(DROP_DATE) >= F.lit(split)), spec
    )
    return loads.replay_prod(second_session, wh, rest, spec, checkpoint=cut_lineage).table


# A caller's staging query: the team dimension written as SQL with bound parameters.
TEAMS_STAGING_QUERY = """
SELECT DISTINCT teamId AS team_number, hash(teamId) AS team_id, teamName AS team_name,
       teamCity AS team_city, dwh_date
FROM IDENTIFIER(:source_table)
WHERE dwh_date = :dwh_date
"""


def custom_staging_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest day's team statistics staged by a caller's parameterised SQL."""
    drops = read_drops(spark, data_dir, "team_statistics")
    day = _latest_date(drops).isoformat()
    wh, landing = _warehouse(spark, "custom")
    loads.land_drop(drops, landing, day, "team_statistics")
    loads.load_raw(spark, wh, landing, day, "TeamStatistics", show_preview=False)
    return loads.run_custom_staging(spark, wh, day, TEAMS_STAGING_QUERY, "TeamStatistics", "teams_stg")


def key_health(prod: DataFrame, key: str, table_name: str) -> DataFrame:
    """Per load date of a prod table: rows, distinct keys, and rows whose key is repeated.

    First loads write without a key check and matched repeated rows stay repeated, so a
    key can be held by several rows; this counts them per load date.  One aggregation per
    key, joined back on the key.
    """
    per_key = prod.groupBy(key).agg(F.count(F.lit(1)).alias("_held"))
    j = prod.join(never_broadcast(per_key), key, "left")
    return j.groupBy(LOAD_DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key).alias("distinct_keys"),
        F.count(F.when(F.col("_held") >= 2, 1)).alias("rows_with_repeated_key"),
    ).select(F.lit(table_name).alias("table_name"), LOAD_DATE, "rows", "distinct_keys", "rows_with_repeated_key")


def prod_key_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key health of the four prod tables after upserting every drop date in order."""
    out = None
    for spec in STAR_TABLES:
        table = _prod_upsert(spark, data_dir, spec.source)
        h = key_health(table, spec.key, spec.prod_table)
        out = h if out is None else out.unionByName(h)
    return out


def _k_sql(expr: str) -> str:
    from courtline.functions import sqltext

    return sqltext.k(expr)


def _raw_load_sql(source: str) -> str:
    from courtline.sources.drops import SOURCE_COLUMNS

    # Landing writes NULL as an empty field, and an empty text reads back as NULL.
    cols = ", ".join(f"NULLIF({c}, '') AS {c}" for c in SOURCE_COLUMNS[source])
    return (
        f"SELECT {cols}, drop_date AS dwh_date FROM {source} "
        f"WHERE drop_date = (SELECT max(drop_date) FROM {source})"
    )


# The raw table after loading the latest snapshot of each source, as DuckDB SQL.
RAW_LOAD_SQL = {source: _raw_load_sql(source) for source in CSV_NAMES}

CUSTOM_STAGING_QUERY_SQL = """
SELECT DISTINCT NULLIF(teamId, '') AS team_number, TEAM_KEY AS team_id, NULLIF(teamName, '') AS team_name,
       NULLIF(teamCity, '') AS team_city, drop_date AS dwh_date
FROM team_statistics WHERE drop_date = (SELECT max(drop_date) FROM team_statistics)
"""

CUSTOM_STAGING_QUERY_SQL = CUSTOM_STAGING_QUERY_SQL.replace("TEAM_KEY", _k_sql("NULLIF(teamId, '')"))
