"""Raw loads through CSV landing against SQL statements of the latest drop."""

from __future__ import annotations

import pytest

from courtline.plans import warehouse_jobs as wj
from tests.conftest import assert_same_rows, duck_frame

CASES = [
    (wj.raw_load_team_statistics_job, wj.RAW_LOAD_SQL["team_statistics"]),
    (wj.raw_load_games_job, wj.RAW_LOAD_SQL["games"]),
    (wj.raw_load_player_statistics_job, wj.RAW_LOAD_SQL["player_statistics"]),
    (wj.raw_load_players_job, wj.RAW_LOAD_SQL["players"]),
    (wj.raw_load_team_histories_job, wj.RAW_LOAD_SQL["team_histories"]),
    (wj.custom_staging_query_job, wj.CUSTOM_STAGING_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_raw_load_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_frame(data_dir, sql))
