"""Lineup cores, teammate reach and form breaks against plain recomputations."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtline.plans import form_breaks, lineups
from courtline.plans.player_stats import _LINES_SQL, CURRENT_BOX_SCORES_SQL, teammate_components
from courtline.plans.team_stats import SCORED_CTE
from courtline.session import cut_lineage
from tests.conftest import duck


def test_cores_match_counting_every_group(spark, sf0001, monkeypatch):
    lines = duck(sf0001).execute(f"""
        WITH {SCORED_CTE}, l AS (SELECT b.*, c.home AS side FROM ({CURRENT_BOX_SCORES_SQL}) b JOIN {_LINES_SQL} c USING (personId, gameId))
        SELECT season, CASE WHEN side = '1' THEN hometeamId ELSE awayteamId END, gameId, personId,
               CASE WHEN side = '1' THEN home_score - away_score ELSE away_score - home_score END
        FROM l JOIN scored USING (gameId) WHERE minutes > 0 AND isfinite(minutes) AND side IN ('0', '1')""").fetchall()
    rosters, margins = defaultdict(set), {}
    for season, team, game, person, margin in lines:
        if team is not None:
            rosters[season, team, game].add(person)
            margins[season, team, game] = margin
    # Groups of three are counted in full; larger ones must hold only groups that count themselves.
    counts = defaultdict(list)
    for (season, team, game), people in rosters.items():
        for group in itertools.combinations(sorted(people), 3):
            counts[season, team, group].append(margins[season, team, game])
    want = {key: found for key, found in counts.items() if len(found) >= 20}
    got = {(r.season, r.teamId, tuple(r.players)): r for r in lineups.lineup_cores_job(spark, sf0001).collect()}
    assert want.keys() == {key for key in got if len(key[2]) == 3}
    for key, found in want.items():
        r = got[key]
        assert (r.size, r.games, r.wins) == (3, len(found), sum(m > 0 for m in found))
        assert math.isclose(r.avg_margin, sum(found) / len(found), abs_tol=1e-9)
    for season, team, group in list(got)[:2000]:
        shared = [g for (s, t, g), people in rosters.items() if (s, t) == (season, team) and people >= set(group)]
        assert got[season, team, group].games == len(shared)


def test_every_frequent_group_is_found_once():
    rng = random.Random(2)
    games_of = {f"p{i}": rng.getrandbits(12) for i in range(8)}
    got = Counter((tuple(g), m) for g, m in lineups.frequent_groups(games_of, 3, 2))
    want = Counter()
    for size in range(2, 9):
        for group in itertools.combinations(sorted(games_of), size):
            mask = (1 << 12) - 1
            for p in group:
                mask &= games_of[p]
            if mask.bit_count() >= 3:
                want[group, mask] += 1
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reach_stays_within_its_bounds(spark, sf0001, odd, folder):
    data_dir = odd if folder == "odd" else sf0001
    sides = defaultdict(set)
    mates = defaultdict(set)
    for person, game, home in duck(data_dir).execute(f"SELECT personId, gameId, home FROM {_LINES_SQL}").fetchall():
        mates[person].add(person)
        if home is not None:
            sides[game, home].add(person)
    for people in sides.values():
        for person in people:
            mates[person] |= people
    got = {(r.personId, r.steps): r.players_estimate for r in lineups.teammate_reach_job(spark, data_dir).collect()}
    assert got.keys() == {(p, s) for p in mates for s in range(1, 7)}
    far = 0
    for person in mates:
        reached, before = {person}, 0
        for steps in range(1, 7):
            reached = set().union(*(mates[p] for p in reached))
            exact, found = len(reached) - 1, got[person, steps]
            assert abs(found - exact) <= max(5, 0.25 * exact) and found >= before and (exact or found == 0)
            far += abs(found - exact) > max(2, 0.1 * exact)
            before = found
    assert far <= 0.01 * len(got)


def plain_stretches(points):
    """The cheapest division by trying all of them."""
    n = len(points)
    if n < 20:
        return [n]
    price = 2 * np.var(points) * math.log(n)
    found = []

    def divide(start, lengths, cost):
        if start == n:
            found.append((round(cost, 7), len(lengths), [-x for x in lengths]))
        for stop in range(start + 10, n + 1):
            part = points[start:stop]
            divide(stop, [*lengths, stop - start], cost + float(((part - part.mean()) ** 2).sum()) + price)

    divide(0, [], 0.0)
    return [-x for x in min(found)[2]]


def test_stretches_match_trying_every_division():
    rng = np.random.default_rng(4)
    for _ in range(60):
        n = int(rng.integers(1, 48))
        points = np.concatenate([rng.poisson(level, n) for level in rng.integers(0, 30, 4)])[rng.integers(0, 3 * n) :][:n]
        assert form_breaks.even_stretches(points) == plain_stretches(points), points.tolist()
    assert form_breaks.even_stretches(np.full(300, 7)) == [300]
    assert form_breaks.even_stretches(np.repeat([0, 20, 0], 10)) == [10, 10, 10]


def test_careers_are_divided_in_order_of_games(spark, sf0001):
    careers = defaultdict(list)
    for person, game, date, points in duck(sf0001).execute(f"""
        SELECT personId, gameId, game_date, coalesce(points, 0) FROM ({CURRENT_BOX_SCORES_SQL})
        WHERE minutes > 0 AND isfinite(minutes) AND game_date IS NOT NULL""").fetchall():
        careers[person].append((date, game, points))
    want = {}
    for person, games in careers.items():
        games.sort()
        start = 0
        for i, length in enumerate(form_breaks.even_stretches(np.array([g[2] for g in games])), 1):
            part = games[start : start + length]
            want[person, i] = (part[0][0], part[-1][0], length, sum(g[2] for g in part) / length)
            start += length
    got = {(r.personId, r.stretch): (r.first_game, r.last_game, r.games, r.avg_points) for r in form_breaks.form_breaks_job(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:3] == want[k][:3] and math.isclose(got[k][3], want[k][3]) for k in want)
    assert any(i > 1 for _, i in want)


def test_teammates_are_linked_in_one_pass_over_the_lines(spark, capsys):
    lines = spark.createDataFrame(
        [("a", "g1", "1"), ("b", "g1", "1"), ("c", "g1", "0"), ("b", "g2", "0"), ("d", "g2", "0"), ("e", "g2", None), ("f", "g2", None)],
        "personId string, gameId string, home string",
    )
    saved = []

    def save(df):
        saved.append(df)
        return cut_lineage(df)

    groups = {tuple(r) for r in teammate_components(lines, checkpoint=save).collect()}
    assert groups == {("a", "a", 3), ("b", "a", 3), ("d", "a", 3), ("c", "c", 1), ("e", "e", 1), ("f", "f", 1)}
    saved[0].explain()
    assert "Join" not in capsys.readouterr().out
