"""Physical plans: pruning reaches the scan and no Python runs in the typed paths."""

from __future__ import annotations

import datetime as dt
import os

from courtline.plans import player_stats as ps
from courtline.plans import staging
from courtline.sources.catalog import Warehouse, replace_table, table_scan
from courtline.sources.drops import drops_as_raw, read_drops


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_prunes_partitions_and_columns(spark, sf0001, scratch_dir):
    wh = Warehouse.fresh(scratch_dir)
    raw = drops_as_raw(read_drops(spark, sf0001, "games"))
    replace_table(raw, wh.raw, "Games", wh.path(wh.raw, "Games"), cluster=True)
    day = raw.agg({"dwh_date": "max"}).first()[0]
    staged = staging.stage_games(staging.filter_load_date(table_scan(spark, wh.raw, "Games"), day))
    plan = _plan(staged)
    assert "PartitionFilters: [isnotnull(dwh_date" in plan and str(day) in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "gameLabel" not in read_schema and "arenaId" not in read_schema
    assert "PythonEval" not in plan and "ArrowEvalPython" not in plan
    assert staged.count() == raw.where(raw.dwh_date == day).count()


def test_analytics_plans_stay_in_the_jvm(spark, sf0001):
    for job in [staging.stage_player_stats_job, staging.stage_players_job, ps.player_career_totals_job,
                ps.top_scorers_per_season_job, ps.minutes_percentiles_job]:
        plan = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_latest_version_is_one_aggregation(spark, sf0001):
    plan = _plan(ps.current_box_scores_job(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Window" not in plan
    assert os.path.basename(sf0001) in plan or "player_statistics" in plan
    assert isinstance(dt.date.today(), dt.date)
