"""Staging transforms against their SQL statements, on the test tables and the odd rows."""

from __future__ import annotations

import pytest

from courtline.plans import staging
from tests.conftest import assert_same_rows, duck_frame

CASES = [
    (staging.stage_teams_job, staging.STAGE_TEAMS_SQL),
    (staging.stage_games_job, staging.STAGE_GAMES_SQL),
    (staging.stage_player_stats_job, staging.STAGE_PLAYER_STATS_SQL),
    (staging.stage_players_job, staging.STAGE_PLAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stage_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_frame(data_dir, sql))


def test_stage_schemas(spark, sf0001):
    expected = {
        staging.stage_teams_job: "team_number:string,team_id:int,team_name:string,team_city:string,dwh_date:date",
        staging.stage_games_job: "game_id:int,game_date:date,home_team_id:int,away_team_id:int,game_type:string,attendance:int,dwh_date:date",
        staging.stage_player_stats_wide_keys_job: "id:bigint,player_id:bigint,game_id:bigint,is_win:boolean,played_minutes:double,points:int,assists:int,blocks:int,steals:int,score_attempts:int,score_mades:int,three_points_attempts:int,three_points_made:int,free_throw_attempts:int,free_throw_made:int,defence_rebounds:int,offense_rebounds:int,fouls:int,turnovers:int,dwh_date:date",
        staging.stage_players_job: "player_id:int,player_number:string,first_name:string,last_name:string,full_name:string,birth_date:date,home_country:string,height_inches:double,height_foot_inches:string,height_cm:double,weight_pound:double,weight_kg:double,is_guard:boolean,is_forward:boolean,is_center:boolean,playing_positions:string,dwh_date:date",
    }
    for job, schema in expected.items():
        got = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in job(spark, sf0001).schema.fields)
        assert got == schema
