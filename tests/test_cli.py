"""The layer loads as commands."""

from __future__ import annotations

import pytest

from courtline import cli
from courtline.plans import warehouse_jobs
from tests.conftest import duck


def test_commands_load_every_table_of_a_day(spark, sf0001):
    rows = warehouse_jobs.load_commands_job(spark, sf0001).collect()
    day = duck(sf0001).execute(
        "SELECT drop_date FROM player_statistics GROUP BY 1 ORDER BY count(*) DESC, drop_date DESC LIMIT 1"
    ).fetchone()[0]
    got = {(r.layer, r.table_name): r.rows for r in rows}
    assert len(got) == 13 and {(r.dwh_date, r.exit_code) for r in rows} == {(day, 0)}
    for source, name in warehouse_jobs.CSV_NAMES.items():
        assert got["raw", name] == duck(sf0001).execute(f"SELECT count(*) FROM {source} WHERE drop_date = ?", [day]).fetchone()[0]
    for spec in warehouse_jobs.STAR_TABLES:
        assert got["prod", spec.prod_table] == got["staging", spec.staging_table]


@pytest.mark.parametrize("arguments", [
    [], ["raw", "--dwh_date", "2024-03-05"], ["raw", "--table", "Games"], ["raw", "--dwh_date", "2024-02-30", "--table", "Games"],
    ["staging", "--dwh_date", "2024-03-05", "--query", "stage_games"], ["prod", "--dwh_date", "2024-03-05", "--pk", "game_id"],
])
def test_wrong_arguments_end_before_anything_is_written(arguments):
    with pytest.raises(SystemExit) as ended:
        cli.parse_arguments(arguments)
    assert ended.value.code
