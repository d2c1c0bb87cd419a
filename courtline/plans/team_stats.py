"""Team analytics over the current version of every game.

A game's current record is the single distinct row of its latest drop; games whose
latest drop sends two different rows are ambiguous and skipped.  Scored games also need
both scores readable.  Seasons run from July 1 to June 30.

Ratings that must process games in order (Elo) or solve a system over a schedule
(PageRank, least-squares margins) run per connected component of the team graph.  Teams
only meet inside their league, so each component is one league: the work is parallel
across leagues and each group is bounded by one league's games.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import sqltext as S
from courtline.functions import season_of, to_date, to_int
from courtline.operators.current import current_games, single_latest
from courtline.operators.graph import connected_components
from courtline.session import cut_lineage, share_package_with_workers
from courtline.sources.drops import read_drops

# Elo parameters: start rating, update factor, home advantage in rating points, scale.
ELO_START = 1500.0
ELO_K = 20.0
ELO_HOME_EDGE = 100.0
ELO_SCALE = 400.0
# PageRank damping factor.
DAMPING = 0.85


def dated_games(games: DataFrame) -> DataFrame:
    """Current games with parsed date, season and scores (scores may be NULL)."""
    g = current_games(games)
    d = to_date("gameDate")
    return g.select(
        "*", d.alias("game_date"), season_of(d).alias("season"),
        to_int("homeScore").alias("home_score"), to_int("awayScore").alias("away_score"),
    )


def scored_games(games: DataFrame) -> DataFrame:
    """Current games with both scores readable and a date."""
    return dated_games(games).where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull() & F.col("game_date").isNotNull()
    )


def decided_games(games: DataFrame) -> DataFrame:
    """Scored, dated games with a winner (equal scores left out)."""
    return scored_games(games).where(F.col("home_score") != F.col("away_score"))


_CURRENT_GAMES_SQL = """(SELECT * FROM (SELECT DISTINCT * FROM games g
   WHERE drop_date = (SELECT max(drop_date) FROM games h WHERE h.gameId = g.gameId))
   QUALIFY count(*) OVER (PARTITION BY gameId) = 1)"""

SCORED_CTE = f"""sg AS (
  SELECT *, {S.dt('gameDate')} AS game_date, {S.season(S.dt('gameDate'))} AS season,
         {S.i('homeScore')} AS home_score, {S.i('awayScore')} AS away_score
  FROM {_CURRENT_GAMES_SQL}),
scored AS (SELECT * FROM sg WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND game_date IS NOT NULL),
decided AS (SELECT * FROM scored WHERE home_score <> away_score)"""


def _is_regular(c: str = "gameType") -> Column:
    return F.lower(F.trim(F.col(c))) == F.lit("regular season")


def team_results(games: DataFrame) -> DataFrame:
    """One row per team per decided game: (teamId, season, gameId, won, regular)."""
    g = decided_games(games)
    home = g.select(F.col("hometeamId").alias("teamId"), "season", "gameId",
                    (F.col("home_score") > F.col("away_score")).alias("won"), _is_regular().alias("regular"))
    away = g.select(F.col("awayteamId").alias("teamId"), "season", "gameId",
                    (F.col("away_score") > F.col("home_score")).alias("won"), _is_regular().alias("regular"))
    return home.unionByName(away)


def season_records(games: DataFrame) -> DataFrame:
    """Regular-season wins, losses and win percentage of each team per season."""
    r = team_results(games).where("regular")
    return r.groupBy("teamId", "season").agg(
        F.count(F.when(F.col("won"), 1)).alias("wins"),
        F.count(F.when(~F.col("won"), 1)).alias("losses"),
    ).withColumn("win_pct", F.col("wins") / (F.col("wins") + F.col("losses")))


def team_season_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season records of every team per season."""
    return season_records(read_drops(spark, data_dir, "games"))


_RECORDS_SQL = """r AS (
  SELECT hometeamId AS teamId, season, home_score > away_score AS won FROM decided WHERE lower(trim(gameType)) = 'regular season'
  UNION ALL SELECT awayteamId, season, away_score > home_score FROM decided WHERE lower(trim(gameType)) = 'regular season'),
rec AS (SELECT teamId, season, count(CASE WHEN won THEN 1 END) AS wins, count(CASE WHEN NOT won THEN 1 END) AS losses,
        count(CASE WHEN won THEN 1 END) / count(*) AS win_pct FROM r GROUP BY teamId, season)"""

TEAM_SEASON_RECORDS_SQL = f"WITH {SCORED_CTE}, {_RECORDS_SQL} SELECT * FROM rec"


def league_of_team_season(records: DataFrame, histories: DataFrame) -> DataFrame:
    """The league of each (teamId, season): greatest league text of the periods covering it."""
    h = histories.select(
        F.col("teamId").alias("_t"), to_int("seasonFounded").alias("_from"),
        F.col("seasonActiveTill").alias("_till_text"), to_int("seasonActiveTill").alias("_till"), "league",
    )
    keys = records.select("teamId", "season").distinct()
    covering = keys.join(
        h,
        (F.col("teamId") == F.col("_t")) & (F.col("_from") <= F.col("season"))
        & (F.col("_till_text").isNull() | (F.col("_till") >= F.col("season"))),
        "left",
    )
    return covering.groupBy("teamId", "season").agg(F.coalesce(F.max("league"), F.lit("unknown")).alias("league"))


def standings(games: DataFrame, histories: DataFrame) -> DataFrame:
    """Teams ranked within league and season by regular-season win percentage (ties share).

    Ranks come from the number of teams per percentage, so no task sorts a league's teams.
    """
    rec = season_records(games)
    lg = league_of_team_season(rec, histories)
    j = rec.join(lg, ["teamId", "season"])
    better = Window.partitionBy("league", "season").orderBy(F.col("win_pct").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = j.groupBy("league", "season", "win_pct").count().select(
        "league", "season", "win_pct", (F.coalesce(F.sum("count").over(better), F.lit(0)) + 1).cast("int").alias("standing")
    )
    return j.join(places, ["league", "season", "win_pct"]).select(
        "league", "season", "teamId", "wins", "losses", "win_pct", "standing"
    )


def league_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League standings of every season."""
    return standings(read_drops(spark, data_dir, "games"), read_drops(spark, data_dir, "team_histories"))


LEAGUE_STANDINGS_SQL = f"""
WITH {SCORED_CTE}, {_RECORDS_SQL},
lg AS (SELECT rec.teamId, rec.season, coalesce(max(h.league), 'unknown') AS league
       FROM rec LEFT JOIN team_histories h ON h.teamId = rec.teamId AND {S.i('h.seasonFounded')} <= rec.season
            AND (h.seasonActiveTill IS NULL OR {S.i('h.seasonActiveTill')} >= rec.season)
       GROUP BY rec.teamId, rec.season)
SELECT lg.league, rec.season, rec.teamId, rec.wins, rec.losses, rec.win_pct,
       CAST(rank() OVER (PARTITION BY lg.league, rec.season ORDER BY rec.win_pct DESC) AS INTEGER) AS standing
FROM rec JOIN lg ON rec.teamId = lg.teamId AND rec.season = lg.season
"""


def home_court(games: DataFrame) -> DataFrame:
    """Per season and game type: games, home wins, home win rate and mean home margin."""
    g = decided_games(games).withColumn("game_type", F.lower(F.trim("gameType")))
    return g.groupBy("season", "game_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("home_score") > F.col("away_score"), 1)).alias("home_wins"),
        F.avg(F.col("home_score").cast("bigint") - F.col("away_score")).alias("mean_margin"),
    ).select("season", "game_type", "games", "home_wins", (F.col("home_wins") / F.col("games")).alias("home_win_rate"), "mean_margin")


def home_court_advantage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and by how much the home team wins, per season and game type."""
    return home_court(read_drops(spark, data_dir, "games"))


HOME_COURT_ADVANTAGE_SQL = f"""
WITH {SCORED_CTE}
SELECT season, lower(trim(gameType)) AS game_type, count(*) AS games,
       count(CASE WHEN home_score > away_score THEN 1 END) AS home_wins,
       count(CASE WHEN home_score > away_score THEN 1 END) / count(*) AS home_win_rate,
       avg(home_score - away_score) AS mean_margin
FROM decided GROUP BY ALL
"""


def home_attendance(games: DataFrame) -> DataFrame:
    """Home attendance per team and season over games with a date and a readable figure."""
    g = dated_games(games).withColumn("att", to_int("attendance")).where(
        F.col("game_date").isNotNull() & F.col("att").isNotNull()
    )
    return g.groupBy("hometeamId", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("att").cast("bigint").alias("total_attendance"),
        F.avg("att").alias("avg_attendance"),
        F.max("att").alias("max_attendance"),
    )


def attendance_by_team_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home attendance summary of every team per season."""
    return home_attendance(read_drops(spark, data_dir, "games"))


ATTENDANCE_BY_TEAM_SEASON_SQL = f"""
WITH {SCORED_CTE}, a AS (SELECT hometeamId, season, {S.i('attendance')} AS att FROM sg WHERE game_date IS NOT NULL)
SELECT hometeamId, season, count(*) AS games, CAST(sum(att) AS BIGINT) AS total_attendance,
       avg(att) AS avg_attendance, max(att) AS max_attendance
FROM a WHERE att IS NOT NULL GROUP BY hometeamId, season
"""


def head_to_head(games: DataFrame) -> DataFrame:
    """Wins between every pair of teams that met, per season (pair ordered by id text)."""
    g = decided_games(games)
    a = F.least("hometeamId", "awayteamId")
    winner = F.when(F.col("home_score") > F.col("away_score"), F.col("hometeamId")).otherwise(F.col("awayteamId"))
    t = g.select(a.alias("team_a"), F.greatest("hometeamId", "awayteamId").alias("team_b"), "season", winner.alias("_w"))
    return t.groupBy("team_a", "team_b", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("_w") == F.col("team_a"), 1)).alias("team_a_wins"),
        F.count(F.when(F.col("_w") == F.col("team_b"), 1)).alias("team_b_wins"),
    )


def head_to_head_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head win tallies of every pair of teams per season."""
    return head_to_head(read_drops(spark, data_dir, "games"))


HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH {SCORED_CTE},
t AS (SELECT least(hometeamId, awayteamId) AS team_a, greatest(hometeamId, awayteamId) AS team_b, season,
             CASE WHEN home_score > away_score THEN hometeamId ELSE awayteamId END AS w FROM decided)
SELECT team_a, team_b, season, count(*) AS games, count(CASE WHEN w = team_a THEN 1 END) AS team_a_wins,
       count(CASE WHEN w = team_b THEN 1 END) AS team_b_wins
FROM t GROUP BY ALL
"""


def season_box_totals(team_statistics: DataFrame) -> DataFrame:
    """Per team and season: games, points for and against, margin, rebounds, assists, 3PA rate."""
    rows = single_latest(team_statistics, ["gameId", "teamId"])
    d = to_date("gameDate")
    r = rows.select(
        "teamId", season_of(d).alias("season"), d.alias("_d"),
        to_int("teamScore").alias("pts"), to_int("opponentScore").alias("opp"),
        to_int("reboundsDefensive").alias("dreb"), to_int("reboundsOffensive").alias("oreb"),
        to_int("assists").alias("ast"), to_int("threePointersAttempted").alias("tpa"),
        to_int("fieldGoalsAttempted").alias("fga"),
    ).where(F.col("_d").isNotNull())
    agg = r.groupBy("teamId", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("pts").cast("bigint").alias("points"),
        F.sum("opp").cast("bigint").alias("opp_points"),
        F.avg(F.col("pts").cast("bigint") - F.col("opp")).alias("avg_margin"),
        (F.coalesce(F.sum("dreb"), F.lit(0)) + F.coalesce(F.sum("oreb"), F.lit(0))).cast("bigint").alias("rebounds"),
        F.sum("ast").cast("bigint").alias("assists"),
        F.sum("tpa").alias("_tpa"), F.sum("fga").alias("_fga"),
    )
    return agg.select(
        "teamId", "season", "games", "points", "opp_points", "avg_margin", "rebounds", "assists",
        F.when(F.col("_fga") != 0, F.col("_tpa") / F.col("_fga")).alias("three_attempt_rate"),
    )


def team_season_box_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season box-score totals of every team from the team statistics."""
    return season_box_totals(read_drops(spark, data_dir, "team_statistics"))


TEAM_SEASON_BOX_TOTALS_SQL = f"""
WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM team_statistics t
        WHERE drop_date = (SELECT max(drop_date) FROM team_statistics u WHERE u.gameId = t.gameId AND u.teamId = t.teamId))
      QUALIFY count(*) OVER (PARTITION BY gameId, teamId) = 1),
r AS (SELECT teamId, {S.season(S.dt('gameDate'))} AS season, {S.dt('gameDate')} AS d,
        {S.i('teamScore')} AS pts, {S.i('opponentScore')} AS opp, {S.i('reboundsDefensive')} AS dreb,
        {S.i('reboundsOffensive')} AS oreb, {S.i('assists')} AS ast, {S.i('threePointersAttempted')} AS tpa,
        {S.i('fieldGoalsAttempted')} AS fga FROM cur)
SELECT teamId, season, count(*) AS games, CAST(sum(pts) AS BIGINT) AS points, CAST(sum(opp) AS BIGINT) AS opp_points,
       avg(pts - opp) AS avg_margin, CAST(coalesce(sum(dreb), 0) + coalesce(sum(oreb), 0) AS BIGINT) AS rebounds,
       CAST(sum(ast) AS BIGINT) AS assists, CASE WHEN sum(fga) <> 0 THEN sum(tpa) / sum(fga) END AS three_attempt_rate
FROM r WHERE d IS NOT NULL GROUP BY teamId, season
"""


def names_as_of_game(games: DataFrame, histories: DataFrame) -> DataFrame:
    """Each game side with the franchise name and city in force in its season."""
    g = scored_games(games)
    sides = g.select("gameId", "season", F.lit("home").alias("side"), F.col("hometeamId").alias("teamId"),
                     F.col("hometeamName").alias("sent_name"), F.col("hometeamCity").alias("sent_city")).unionByName(
        g.select("gameId", "season", F.lit("away").alias("side"), F.col("awayteamId").alias("teamId"),
                 F.col("awayteamName").alias("sent_name"), F.col("awayteamCity").alias("sent_city")))
    h = histories.select(
        F.col("teamId").alias("_t"), "seasonFounded", to_int("seasonFounded").alias("_from"),
        F.col("seasonActiveTill").alias("_till_text"), to_int("seasonActiveTill").alias("_till"),
        "teamName", "teamCity",
    ).distinct()
    j = sides.join(
        h,
        (F.col("teamId") == F.col("_t")) & (F.col("_from") <= F.col("season"))
        & (F.col("_till_text").isNull() | (F.col("_till") >= F.col("season"))),
        "left",
    )
    best = j.groupBy("gameId", "side", "teamId", "season", "sent_name", "sent_city").agg(
        F.max(F.struct("seasonFounded", "teamName", "teamCity")).alias("_h")
    )
    hn, hc = F.col("_h.teamName"), F.col("_h.teamCity")

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.lower(F.trim(a)) == F.lower(F.trim(b)), F.lit(False))

    return best.select(
        "gameId", "side", "teamId", "season", hn.alias("history_name"), hc.alias("history_city"),
        "sent_name", "sent_city",
        (same(hn, F.col("sent_name")) & same(hc, F.col("sent_city"))).alias("matches"),
    )


def team_names_as_of_game_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Franchise names in force for every game side, checked against the sent names."""
    return names_as_of_game(read_drops(spark, data_dir, "games"), read_drops(spark, data_dir, "team_histories"))


TEAM_NAMES_AS_OF_GAME_SQL = f"""
WITH {SCORED_CTE},
sides AS (SELECT gameId, season, 'home' AS side, hometeamId AS teamId, hometeamName AS sent_name, hometeamCity AS sent_city FROM scored
          UNION ALL SELECT gameId, season, 'away', awayteamId, awayteamName, awayteamCity FROM scored),
h AS (SELECT DISTINCT teamId, seasonFounded, seasonActiveTill, teamName, teamCity FROM team_histories),
j AS (SELECT s.*, h.seasonFounded, h.teamName, h.teamCity,
             row_number() OVER (PARTITION BY s.gameId, s.side ORDER BY h.seasonFounded DESC NULLS LAST, h.teamName DESC NULLS LAST, h.teamCity DESC NULLS LAST) AS rn
      FROM sides s LEFT JOIN h ON h.teamId = s.teamId AND {S.i('h.seasonFounded')} <= s.season
           AND (h.seasonActiveTill IS NULL OR {S.i('h.seasonActiveTill')} >= s.season))
SELECT gameId, side, teamId, season, teamName AS history_name, teamCity AS history_city, sent_name, sent_city,
       coalesce(lower(trim(teamName)) = lower(trim(sent_name)), FALSE) AND coalesce(lower(trim(teamCity)) = lower(trim(sent_city)), FALSE) AS matches
FROM j WHERE rn = 1
"""


# --- ratings per league ------------------------------------------------------------------

def _with_component(g: DataFrame, checkpoint=None) -> DataFrame:
    share_package_with_workers(g.sparkSession)
    comps = connected_components(g.select(F.col("hometeamId").alias("src"), F.col("awayteamId").alias("dst")),
                                 checkpoint=checkpoint or cut_lineage)
    return g.join(comps.select(F.col("vertex").alias("hometeamId"), "component"), "hometeamId")


def _elo_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["game_date", "gameId"], kind="mergesort")
    rating: dict = {}
    games: dict = {}
    for h, a, won in zip(pdf["hometeamId"], pdf["awayteamId"], pdf["home_won"]):
        rh, ra = rating.get(h, ELO_START), rating.get(a, ELO_START)
        e = 1.0 / (1.0 + 10.0 ** ((ra - rh - ELO_HOME_EDGE) / ELO_SCALE))
        delta = ELO_K * ((1.0 if won else 0.0) - e)
        rating[h], rating[a] = rh + delta, ra - delta
        games[h] = games.get(h, 0) + 1
        games[a] = games.get(a, 0) + 1
    return pd.DataFrame({"teamId": list(rating), "rating": [rating[t] for t in rating],
                         "games": [games[t] for t in rating]})


def elo_ratings(games: DataFrame, checkpoint=None) -> DataFrame:
    """Final Elo rating of every team, updated game by game in date then gameId order."""
    g = decided_games(games).select(
        "gameId", "game_date", "hometeamId", "awayteamId", (F.col("home_score") > F.col("away_score")).alias("home_won")
    )
    g = _with_component(g, checkpoint)
    return g.groupBy("component").applyInPandas(_elo_group, "teamId string, rating double, games long")


def team_elo_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings of every team over all current games."""
    return elo_ratings(read_drops(spark, data_dir, "games"))


def _pagerank_group(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["hometeamId"]) | set(pdf["awayteamId"]))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for h, a, won in zip(pdf["hometeamId"], pdf["awayteamId"], pdf["home_won"]):
        loser, winner = (a, h) if won else (h, a)
        w[idx[loser], idx[winner]] += 1.0
    out = w.sum(axis=1)
    m = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    x = np.linalg.solve(np.eye(n) - DAMPING * m.T, np.ones(n))
    return pd.DataFrame({"teamId": teams, "x": x})


def win_pagerank(games: DataFrame, checkpoint=None) -> DataFrame:
    """PageRank of teams on the loser-to-winner graph, teleport and dangling mass uniform.

    The stationary ranks satisfy r = c * 1 + d * M^T r with one scalar c for all teams, so
    r = c * x with x = (I - d M^T)^-1 1.  M is block diagonal by league, so each league
    solves its x exactly and in parallel; c = 1 / sum(x) makes the ranks sum to one.
    """
    g = decided_games(games).select(
        "gameId", "hometeamId", "awayteamId", (F.col("home_score") > F.col("away_score")).alias("home_won")
    )
    g = _with_component(g, checkpoint)
    x = g.groupBy("component").applyInPandas(_pagerank_group, "teamId string, x double")
    x = cut_lineage(x)
    # The single normalising total, joined on a constant key.
    total = x.agg(F.sum("x").alias("_t")).withColumn("_one", F.lit(1))
    return x.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "teamId", (F.col("x") / F.col("_t")).alias("rank")
    )


def team_win_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every team on the graph of wins."""
    return win_pagerank(read_drops(spark, data_dir, "games"))


def _margin_design(pdf: pd.DataFrame):
    teams = sorted(set(pdf["hometeamId"]) | set(pdf["awayteamId"]))
    idx = {t: i for i, t in enumerate(teams)}
    a = np.zeros((len(pdf), len(teams)))
    for r, (h, w) in enumerate(zip(pdf["hometeamId"], pdf["awayteamId"])):
        a[r, idx[h]] += 1.0
        a[r, idx[w]] -= 1.0
    return teams, a, pdf["margin"].to_numpy(dtype=float)


def _margin_home_terms(pdf: pd.DataFrame) -> pd.DataFrame:
    _, a, y = _margin_design(pdf)
    ones = np.ones(len(y))
    resid_ones = ones - a @ np.linalg.lstsq(a, ones, rcond=None)[0]
    return pd.DataFrame({"season": [int(pdf["season"].iloc[0])], "num": [float(resid_ones @ y)],
                         "den": [float(resid_ones @ resid_ones)]})


def _margin_ratings_group(pdf: pd.DataFrame) -> pd.DataFrame:
    teams, a, y = _margin_design(pdf)
    h = float(pdf["home_edge"].iloc[0])
    r = np.linalg.lstsq(a, y - h, rcond=None)[0]
    r = r - r.mean()
    return pd.DataFrame({"teamId": teams, "season": int(pdf["season"].iloc[0]), "rating": r, "home_edge": h})


def margin_ratings(games: DataFrame, checkpoint=None) -> DataFrame:
    """Per-season least-squares team ratings and home edge explaining score margins.

    The home edge is shared by a season's components and the ratings are not, so the
    fit separates: each component reports its part of the normal equation for the edge
    (residuals of the home column after projecting out its teams), the season's edge is
    their ratio, and each component then fits its ratings, centred to sum to zero.
    """
    g = scored_games(games).select(
        "gameId", "season", "hometeamId", "awayteamId", (F.col("home_score").cast("bigint") - F.col("away_score")).alias("margin")
    )
    comps = connected_components(
        g.select(F.concat_ws("|", F.col("season").cast("string"), "hometeamId").alias("src"),
                 F.concat_ws("|", F.col("season").cast("string"), "awayteamId").alias("dst")),
        checkpoint=checkpoint or cut_lineage,
    )
    g = g.withColumn("_v", F.concat_ws("|", F.col("season").cast("string"), "hometeamId")).join(
        comps.select(F.col("vertex").alias("_v"), "component"), "_v"
    ).drop("_v")
    g = cut_lineage(g)
    share_package_with_workers(g.sparkSession)
    terms = g.groupBy("season", "component").applyInPandas(_margin_home_terms, "season int, num double, den double")
    edge = terms.groupBy("season").agg(
        F.when(F.sum("den") > 1e-12, F.sum("num") / F.sum("den")).otherwise(F.lit(0.0)).alias("home_edge")
    )
    g = g.join(edge, "season")
    return g.groupBy("season", "component").applyInPandas(
        _margin_ratings_group, "teamId string, season int, rating double, home_edge double"
    )


def margin_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares margin ratings of every team per season."""
    return margin_ratings(read_drops(spark, data_dir, "games"))
