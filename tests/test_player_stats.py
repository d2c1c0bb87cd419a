"""Player analytics against their SQL statements, and the approximate ones against exact values."""

from __future__ import annotations

import math

import pytest

from courtline.plans import player_stats as ps
from tests.conftest import assert_same_rows, duck, duck_frame

CASES = [
    (ps.current_box_scores_job, ps.CURRENT_BOX_SCORES_SQL),
    (ps.player_career_totals_job, ps.PLAYER_CAREER_TOTALS_SQL),
    (ps.player_season_averages_job, ps.PLAYER_SEASON_AVERAGES_SQL),
    (ps.shooting_splits_job, ps.SHOOTING_SPLITS_SQL),
    (ps.double_doubles_job, ps.DOUBLE_DOUBLES_SQL),
    (ps.top_scorers_per_season_job, ps.TOP_SCORERS_PER_SEASON_SQL),
    (ps.player_rolling_points_job, ps.PLAYER_ROLLING_POINTS_SQL),
    (ps.scoring_streaks_job, ps.SCORING_STREAKS_SQL),
    (ps.box_score_outliers_job, ps.BOX_SCORE_OUTLIERS_SQL),
    (ps.minutes_percentiles_job, ps.MINUTES_PERCENTILES_SQL),
    (ps.player_debuts_job, ps.PLAYER_DEBUTS_SQL),
    (ps.country_representation_job, ps.COUNTRY_REPRESENTATION_SQL),
    (ps.player_team_seasons_job, ps.PLAYER_TEAM_SEASONS_SQL),
    (ps.wide_game_facts_job, ps.WIDE_GAME_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_player_stats_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_frame(data_dir, sql))


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.season: r.players_estimate for r in ps.approx_distinct_players_per_season_job(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        f"WITH {ps.LINES_CTE} SELECT season, count(DISTINCT personId) FROM lines WHERE season IS NOT NULL GROUP BY season"
    ).fetchall())
    assert got.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    for r in ps.approx_points_quantiles_job(spark, sf001).collect():
        vals = sorted(v for (v,) in con.execute(
            f"WITH {ps.LINES_CTE} SELECT coalesce(n_points, 0) FROM lines WHERE played AND season = {r.season}"
        ).fetchall())
        n = len(vals)
        assert r.lines == n
        for p, q in [(0.5, r.q50), (0.9, r.q90), (0.99, r.q99)]:
            target = math.ceil(p * n)
            lo = sum(1 for v in vals if v < q) + 1
            hi = sum(1 for v in vals if v <= q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = ps.stratified_line_sample_job(spark, sf001)
    b = ps.stratified_line_sample_job(spark, sf001).repartition(7)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert len(set((r[0], r[1]) for r in rows_a)) == len(rows_a)
    con = duck(sf001)
    sizes = dict(con.execute(f"WITH {ps.LINES_CTE} SELECT season, count(*) FROM lines WHERE season IS NOT NULL GROUP BY season").fetchall())
    got: dict = {}
    for r in rows_a:
        got[r[2]] = got.get(r[2], 0) + 1
    for s, n in sizes.items():
        mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert abs(got.get(s, 0) - mean) <= 4 * sd + 1


def test_teammate_components_equal_union_find(spark, sf001):
    con = duck(sf001)
    rows = con.execute(f"WITH {ps.LINES_CTE} SELECT personId, gameId, home FROM lines").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups: dict = {}
    for p, g, h in rows:
        find(p)
        groups.setdefault((g, h), []).append(p)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp: dict = {}
    for p in parent:
        comp.setdefault(find(p), []).append(p)
    expected = {p: (min(ms), len(ms)) for ms in comp.values() for p in ms}
    got = {r.personId: (r.component, r.size) for r in ps.teammate_components_job(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "sf0001"])
def test_similar_players_equal_brute_force(spark, request, which):
    import numpy as np

    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    rows = con.execute(f"""WITH {ps.LINES_CTE},
        p AS (SELECT personId, count(*) AS g, avg(coalesce(n_points,0)) a, avg(coalesce(n_reboundsDefensive,0)+coalesce(n_reboundsOffensive,0)) b,
                     avg(coalesce(n_assists,0)) c, avg(coalesce(n_steals,0)) d, avg(coalesce(n_blocks,0)) e,
                     avg(coalesce(n_threePointersAttempted,0)) f, avg(coalesce(n_freeThrowsAttempted,0)) h, avg(minutes) m
              FROM lines WHERE played GROUP BY personId)
        SELECT personId, a, b, c, d, e, f, h, m FROM p WHERE g >= 20 ORDER BY personId""").fetchall()
    ids = [r[0] for r in rows]
    x = np.array([r[1:] for r in rows], dtype=float)
    sd = x.std(axis=0)
    x = (x[:, sd > 0] - x[:, sd > 0].mean(axis=0)) / sd[sd > 0]
    expected = {}
    for i, pid in enumerate(ids):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = sorted((d[j], ids[j]) for j in range(len(ids)) if j != i)[:5]
        expected[pid] = [(nb, dist) for dist, nb in order]
    got: dict = {}
    for r in ps.similar_players_job(spark, data_dir).collect():
        got.setdefault(r.personId, []).append((r.place, r.neighbour, r.distance))
    assert got.keys() == expected.keys()
    for pid, exp in expected.items():
        mine = sorted(got[pid])
        assert [p for p, _, _ in mine] == list(range(1, len(exp) + 1))
        for (_, nb, dist), (enb, edist) in zip(mine, exp):
            assert nb == enb and math.isclose(dist, edist, rel_tol=1e-9, abs_tol=1e-9)
