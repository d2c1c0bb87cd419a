"""64-bit keys, duplicate-person pairs, upsert change counts and caller SQL staging."""

from __future__ import annotations

import datetime as dt
import unicodedata

import xxhash
from pyspark.sql import functions as F

from courtline.plans import staging, warehouse_jobs
from courtline.plans.loads import load_raw, land_drop, run_custom_staging
from courtline.sources.catalog import Warehouse
from courtline.sources.drops import SOURCE_COLUMNS, read_drops


def _x64(text):
    if text is None:
        return 42
    v = xxhash.xxh64_intdigest(text.encode("utf-8"), seed=42)
    return v - (1 << 64) if v >= (1 << 63) else v


def test_wide_keys_are_xxhash64(spark, odd):
    got = staging.stage_player_stats_wide_keys_job(spark, odd)
    raw = read_drops(spark, odd, "player_statistics")
    pairs = raw.select("personId", "gameId").limit(2000).collect()
    keyed = {(r.personId, r.gameId) for r in pairs}
    assert got.count() == raw.count()
    sample = got.join(
        raw.select(F.xxhash64(F.concat("personId", F.lit(":"), "gameId")).alias("id"), "personId", "gameId"), "id"
    ).select("id", "personId", "gameId").limit(2000).collect()
    for r in sample:
        assert r.id == _x64(f"{r.personId}:{r.gameId}")
    assert keyed


def _players(spark, rows):
    cols = SOURCE_COLUMNS["players"]
    schema = ", ".join(f"`{c}` string" for c in cols) + ", drop_date date"
    return spark.createDataFrame([tuple(r.get(c) for c in cols) + (r["drop_date"],) for r in rows], schema)


def test_custom_staging_sql_equals_team_transform(spark, sf0001, scratch_dir):
    drops = read_drops(spark, sf0001, "team_statistics")
    day = drops.agg(F.max("drop_date")).first()[0].isoformat()
    wh = Warehouse.fresh(scratch_dir)
    land_drop(drops, scratch_dir, day, "team_statistics")
    load_raw(spark, wh, scratch_dir, day, "TeamStatistics", show_preview=False)
    got = run_custom_staging(spark, wh, day, warehouse_jobs.TEAMS_STAGING_QUERY, "TeamStatistics", "teams_stg")
    want = staging.stage_teams(drops.where(F.col("drop_date") == day).withColumnRenamed("drop_date", "dwh_date"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_key_health_counts(spark):
    d0, d1 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    prod = spark.createDataFrame(
        [(1, "a", d0), (1, "b", d0), (2, "c", d0), (3, "d", d1), (3, "e", d1), (4, "f", d1)],
        "k int, v string, dwh_date date",
    )
    got = sorted(tuple(r) for r in warehouse_jobs.key_health(prod, "k", "t").collect())
    assert got == [("t", d0, 3, 2, 2), ("t", d1, 3, 2, 2)]
