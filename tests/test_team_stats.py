"""Team analytics against SQL statements, and ratings against direct whole-graph solutions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from courtline.plans import team_stats as ts
from tests.conftest import assert_same_rows, duck, duck_frame

CASES = [
    (ts.team_season_records_job, ts.TEAM_SEASON_RECORDS_SQL),
    (ts.league_standings_job, ts.LEAGUE_STANDINGS_SQL),
    (ts.home_court_advantage_job, ts.HOME_COURT_ADVANTAGE_SQL),
    (ts.attendance_by_team_season_job, ts.ATTENDANCE_BY_TEAM_SEASON_SQL),
    (ts.head_to_head_records_job, ts.HEAD_TO_HEAD_RECORDS_SQL),
    (ts.team_season_box_totals_job, ts.TEAM_SEASON_BOX_TOTALS_SQL),
    (ts.team_names_as_of_game_job, ts.TEAM_NAMES_AS_OF_GAME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_team_stats_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_frame(data_dir, sql))


def _decided(data_dir):
    return duck(data_dir).execute(
        f"WITH {ts.SCORED_CTE} SELECT gameId, game_date, hometeamId, awayteamId, home_score, away_score, season "
        "FROM decided ORDER BY game_date, gameId"
    ).fetchall()


def test_elo_equals_one_sequential_pass(spark, sf001):
    rating, games = {}, {}
    for _, _, h, a, hs, as_, _ in _decided(sf001):
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh - 100) / 400))
        d = 20 * ((1.0 if hs > as_ else 0.0) - e)
        rating[h], rating[a] = rh + d, ra - d
        games[h], games[a] = games.get(h, 0) + 1, games.get(a, 0) + 1
    got = {r.teamId: (r.rating, r.games) for r in ts.team_elo_ratings_job(spark, sf001).collect()}
    assert got.keys() == rating.keys()
    for t in rating:
        assert math.isclose(got[t][0], rating[t], rel_tol=1e-9) and got[t][1] == games[t]
    assert math.isclose(sum(v for v, _ in got.values()), 1500 * len(got), rel_tol=1e-9)


def test_pagerank_equals_power_iteration(spark, sf001):
    rows = _decided(sf001)
    teams = sorted({r[2] for r in rows} | {r[3] for r in rows})
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for _, _, h, a, hs, as_, _ in rows:
        loser, winner = (a, h) if hs > as_ else (h, a)
        w[idx[loser], idx[winner]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        spread = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (spread + dangling / n)
    got = {x.teamId: x.rank for x in ts.team_win_pagerank_job(spark, sf001).collect()}
    for t, i in idx.items():
        assert math.isclose(got[t], r[i], rel_tol=1e-6)


def test_margin_ratings_equal_whole_season_least_squares(spark, sf001):
    rows = duck(sf001).execute(
        f"WITH {ts.SCORED_CTE} SELECT season, hometeamId, awayteamId, home_score - away_score FROM scored"
    ).fetchall()
    got = {(r.teamId, r.season): (r.rating, r.home_edge) for r in ts.margin_ratings_job(spark, sf001).collect()}
    for season in sorted({r[0] for r in rows}):
        games = [r for r in rows if r[0] == season]
        teams = sorted({g[1] for g in games} | {g[2] for g in games})
        idx = {t: i for i, t in enumerate(teams)}
        a = np.zeros((len(games), len(teams) + 1))
        y = np.array([g[3] for g in games], dtype=float)
        for k, g in enumerate(games):
            a[k, 0], a[k, 1 + idx[g[1]]], a[k, 1 + idx[g[2]]] = 1, 1, -1
        sol = np.linalg.lstsq(a, y, rcond=None)[0]
        fitted = a @ sol
        mine = np.array([got[(g[1], season)][1] + got[(g[1], season)][0] - got[(g[2], season)][0] for g in games])
        assert np.allclose(mine, fitted, atol=1e-6)
        assert math.isclose(got[(teams[0], season)][1], sol[0], rel_tol=1e-6, abs_tol=1e-6)
