"""Summaries per load date against exact answers."""

from __future__ import annotations

import bisect
import datetime as dt
import math

from courtline.functions import sqltext as S
from courtline.plans import load_summaries
from courtline.sources.drops import read_drops
from tests.conftest import duck


def exact_lines(data_dir):
    return duck(data_dir).execute(
        f"SELECT drop_date, personId, {S.i('points')} AS points FROM player_statistics WHERE personId <> '0' AND {S.i('points')} IS NOT NULL"
    ).fetchall()


def assert_close(rows, lines):
    for r in rows:
        part = [(p, x) for d, p, x in lines if r.range_start <= d <= r.range_end]
        values, players = sorted(x for _, x in part), len({p for p, _ in part})
        assert r.lines == len(part)
        assert abs(r.players_estimate - players) <= max(1, 0.05 * players)
        for p, found in ((0.5, r.q50), (0.9, r.q90)):
            if not part:
                assert found is None
                continue
            rank, room = math.ceil(p * len(values)), max(1, 0.02 * len(values))
            assert bisect.bisect_left(values, found) + 1 - room <= rank <= bisect.bisect_right(values, found) + room


def test_estimates_stay_within_their_bounds(spark, sf0001):
    rows = load_summaries.load_range_estimates_job(spark, sf0001).collect()
    drops = {r[0] for r in duck(sf0001).execute("SELECT DISTINCT drop_date FROM player_statistics").fetchall()}
    assert {r.range_end for r in rows} == drops and len(rows) == len(drops)
    assert {(r.range_end - r.range_start).days for r in rows} == {27}
    assert_close(rows, exact_lines(sf0001))


def test_a_day_loaded_again_replaces_only_its_own_summary(spark, odd, scratch_dir):
    path, lines = f"{scratch_dir}/days", read_drops(spark, odd, "player_statistics")
    load_summaries.summarise_days(lines, path)
    exact = exact_lines(odd)
    day = max(exact)[0]
    again = lines.where(lines.drop_date == day).limit(1).cache()
    load_summaries.summarise_days(again.selectExpr("'new' AS personId", "'7' AS points", "drop_date"), path)
    ends = [(day, day), (min(exact)[0], day), (day + dt.timedelta(1), day + dt.timedelta(9))]
    found = load_summaries.estimate_ranges(spark.createDataFrame(ends, "range_start date, range_end date"), path).collect()
    assert len(found) == 3
    assert_close(found, [r for r in exact if r[0] != day] + [(day, "new", 7)])
