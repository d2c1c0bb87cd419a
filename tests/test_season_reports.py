"""Season reports against SQL statements of the same results."""

from __future__ import annotations

import pytest

from courtline.plans import season_reports as sr
from tests.conftest import assert_same_rows, duck_frame

CASES = [
    (sr.team_roster_changes_job, sr.TEAM_ROSTER_CHANGES_SQL),
    (sr.player_minutes_load_job, sr.PLAYER_MINUTES_LOAD_SQL),
    (sr.teammate_pair_results_job, sr.TEAMMATE_PAIR_RESULTS_SQL),
    (sr.arena_fill_rates_job, sr.ARENA_FILL_RATES_SQL),
    (sr.league_season_report_job, sr.LEAGUE_SEASON_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_season_reports_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_frame(data_dir, sql))
