"""Season reports: lineups, schedules, teammates, arenas and leagues.

All of them read current records only: the latest version of every game, arena and
identified player's box-score line.  Seasons run from July 1 to June 30.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import sqltext as S
from courtline.functions import season_of, to_date, to_double, to_int
from courtline.operators.current import current_games, current_lines, single_latest
from courtline.plans.player_stats import LINES_CTE
from courtline.plans.team_stats import SCORED_CTE, dated_games, league_of_team_season, scored_games
from courtline.sources.drops import read_drops

# A schedule is heavy from this many games or minutes within seven days.
HEAVY_GAMES = 4
HEAVY_MINUTES = 150.0


def played_lines(player_statistics: DataFrame) -> DataFrame:
    """Current lines with a finite number of minutes above zero."""
    lines = current_lines(player_statistics, ["gameDate", "home", "numMinutes"]).withColumn("minutes", to_double("numMinutes"))
    # NaN sorts above infinity, so this leaves out both.
    return lines.where((F.col("minutes") > 0) & (F.col("minutes") < F.lit(float("inf"))))


_PLAYED_SQL = "minutes > 0 AND isfinite(minutes)"


def roster_changes(player_statistics: DataFrame, games: DataFrame) -> DataFrame:
    """Players in exactly one of the lineups of a team's consecutive games of a season.

    Each line counts for its own game and against the team's next one, so a single
    aggregation finds who joined and who left.
    """
    day = to_date("gameDate")
    dated = current_games(games).select("gameId", "hometeamId", "awayteamId", day.alias("game_date"), season_of(day).alias("season"))
    team = F.when(F.col("home") == "1", F.col("hometeamId")).when(F.col("home") == "0", F.col("awayteamId"))
    lineups = (
        current_lines(player_statistics, ["home"])
        .join(dated.where("game_date IS NOT NULL"), "gameId")
        .select(team.alias("teamId"), "season", "game_date", "gameId", "personId")
        .where("teamId IS NOT NULL")
    )
    in_order = Window.partitionBy("teamId", "season").orderBy("game_date", "gameId")
    game = F.struct("game_date", "gameId")
    schedule = lineups.select("teamId", "season", "game_date", "gameId").distinct().select(
        "teamId", "gameId", F.lag(game).over(in_order).isNotNull().alias("has_previous"), F.lead(game).over(in_order).alias("next")
    )
    sides = F.array(
        F.when(F.col("has_previous"), F.struct("game_date", "gameId", F.lit(1).alias("sign"))),
        F.when(F.col("next").isNotNull(), F.struct("next.game_date", "next.gameId", F.lit(-1).alias("sign"))),
    )
    seen = lineups.join(schedule, ["teamId", "gameId"]).select("teamId", "season", "personId", F.explode(sides).alias("at")).where("at IS NOT NULL")
    return seen.groupBy("teamId", "season", "at.gameId", "at.game_date", "personId").agg(F.sum("at.sign").alias("balance")).where(
        "balance <> 0"
    ).select(
        "teamId", "season", "gameId", "game_date", "personId", F.when(F.col("balance") > 0, "joined").otherwise("left").alias("change")
    )


def team_roster_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who joined and left each team's lineup from game to game."""
    return roster_changes(read_drops(spark, data_dir, "player_statistics"), read_drops(spark, data_dir, "games"))


TEAM_ROSTER_CHANGES_SQL = f"""
WITH {SCORED_CTE}, {LINES_CTE},
lineup AS (SELECT * FROM (
  SELECT CASE l.home WHEN '1' THEN g.hometeamId WHEN '0' THEN g.awayteamId END AS teamId, g.season, g.game_date, g.gameId, l.personId
  FROM lines l JOIN sg g ON g.gameId = l.gameId WHERE g.game_date IS NOT NULL) WHERE teamId IS NOT NULL),
pairs AS (SELECT *, lag(gameId) OVER (PARTITION BY teamId, season ORDER BY game_date, gameId) AS previous
          FROM (SELECT DISTINCT teamId, season, game_date, gameId FROM lineup))
SELECT p.teamId, p.season, p.gameId, p.game_date, l.personId, 'joined' AS change
FROM pairs p JOIN lineup l ON l.teamId = p.teamId AND l.gameId = p.gameId
WHERE p.previous IS NOT NULL AND (p.teamId, p.previous, l.personId) NOT IN (SELECT (teamId, gameId, personId) FROM lineup)
UNION ALL
SELECT p.teamId, p.season, p.gameId, p.game_date, l.personId, 'left'
FROM pairs p JOIN lineup l ON l.teamId = p.teamId AND l.gameId = p.previous
WHERE (p.teamId, p.gameId, l.personId) NOT IN (SELECT (teamId, gameId, personId) FROM lineup)
"""


def minutes_load(player_statistics: DataFrame) -> DataFrame:
    """Games and minutes of each player in the seven days up to every day they played."""
    days = played_lines(player_statistics).withColumn("game_date", to_date("gameDate")).where("game_date IS NOT NULL").groupBy(
        "personId", "game_date"
    ).agg(F.count("*").alias("games"), F.sum("minutes").alias("minutes"))
    week = Window.partitionBy("personId").orderBy(F.unix_date("game_date")).rangeBetween(-6, 0)
    return days.select(
        "personId", "game_date", F.sum("games").over(week).alias("games"), F.sum("minutes").over(week).alias("minutes")
    ).withColumn("heavy", (F.col("games") >= HEAVY_GAMES) | (F.col("minutes") >= HEAVY_MINUTES))


def player_minutes_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling seven-day load of every player."""
    return minutes_load(read_drops(spark, data_dir, "player_statistics"))


PLAYER_MINUTES_LOAD_SQL = f"""
WITH {LINES_CTE},
days AS (SELECT personId, game_date, count(*) AS n, sum(minutes) AS m FROM lines
         WHERE {_PLAYED_SQL} AND game_date IS NOT NULL GROUP BY ALL),
loads AS (SELECT a.personId, a.game_date, CAST(sum(b.n) AS BIGINT) AS games, sum(b.m) AS minutes
          FROM days a JOIN days b ON a.personId = b.personId AND b.game_date BETWEEN a.game_date - 6 AND a.game_date GROUP BY ALL)
SELECT *, games >= {HEAVY_GAMES} OR minutes >= {HEAVY_MINUTES} AS heavy FROM loads
"""


def pair_results(player_statistics: DataFrame, games: DataFrame) -> DataFrame:
    """Games, wins and mean margin of every two teammates who both played, per season.

    Pairs are formed within one side of one game, so their number is bounded by a lineup.
    """
    margin = F.col("home_score").cast("bigint") - F.col("away_score")
    sides = played_lines(player_statistics).where(F.col("home").isin("0", "1")).select("gameId", "home", "personId")
    pairs = sides.withColumnRenamed("personId", "player_a").join(
        sides.withColumnRenamed("personId", "player_b"), ["gameId", "home"]
    ).where("player_a < player_b")
    results = scored_games(games).select("gameId", "season", margin.alias("margin"))
    own = F.when(F.col("home") == "1", F.col("margin")).otherwise(-F.col("margin"))
    return pairs.join(results, "gameId").withColumn("margin", own).groupBy("season", "player_a", "player_b").agg(
        F.count("*").alias("games"), F.count_if(F.col("margin") > 0).alias("wins"), F.avg("margin").alias("avg_margin")
    )


def teammate_pair_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of every pair of teammates per season."""
    return pair_results(read_drops(spark, data_dir, "player_statistics"), read_drops(spark, data_dir, "games"))


TEAMMATE_PAIR_RESULTS_SQL = f"""
WITH {SCORED_CTE}, {LINES_CTE},
p AS (SELECT gameId, home, personId FROM lines WHERE home IN ('0', '1') AND {_PLAYED_SQL}),
m AS (SELECT s.season, a.personId AS player_a, b.personId AS player_b,
             (s.home_score::BIGINT - s.away_score) * CASE a.home WHEN '1' THEN 1 ELSE -1 END AS margin
      FROM p a JOIN p b ON a.gameId = b.gameId AND a.home = b.home AND a.personId < b.personId JOIN scored s ON s.gameId = a.gameId)
SELECT season, player_a, player_b, count(*) AS games, count(*) FILTER (margin > 0) AS wins, avg(margin) AS avg_margin FROM m GROUP BY ALL
"""


def fill_rates(games: DataFrame, arenas: DataFrame) -> DataFrame:
    """Attendance of each arena and season, and its share of the arena's capacity.

    An arena whose latest drop sends several different rows has no record; an unreadable
    or non-positive capacity is unknown.
    """
    seats = to_int("capacity")
    records = single_latest(arenas, ["arenaId"]).select("arenaId", "name", F.when(seats > 0, seats).alias("capacity"))
    counted = dated_games(games).select("arenaId", "season", "game_date", to_int("attendance").alias("seen")).where(
        "arenaId IS NOT NULL AND game_date IS NOT NULL AND seen IS NOT NULL"
    )
    return counted.join(records, "arenaId", "left").groupBy("arenaId", "season", "name", "capacity").agg(
        F.count("*").alias("games"), F.avg("seen").alias("avg_attendance"),
        (F.sum("seen") / (F.count("*") * F.col("capacity"))).alias("fill_rate"),
        F.when(F.col("capacity").isNotNull(), F.count_if(F.col("seen") >= F.col("capacity"))).alias("full_games"),
    )


def arena_fill_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full every arena was per season."""
    return fill_rates(read_drops(spark, data_dir, "games"), spark.read.parquet(f"{data_dir}/arenas.parquet"))


ARENA_FILL_RATES_SQL = f"""
WITH {SCORED_CTE},
sent AS (SELECT DISTINCT * FROM arenas a WHERE drop_date = (SELECT max(drop_date) FROM arenas b WHERE b.arenaId = a.arenaId)),
record AS (SELECT arenaId, any_value(name) AS name, any_value(CASE WHEN {S.i('capacity')} > 0 THEN {S.i('capacity')} END) AS capacity
           FROM sent GROUP BY arenaId HAVING count(*) = 1),
counted AS (SELECT arenaId, season, {S.i('attendance')} AS seen FROM sg WHERE arenaId IS NOT NULL AND game_date IS NOT NULL)
SELECT c.arenaId, c.season, r.name, r.capacity, count(*) AS games, avg(seen) AS avg_attendance,
       sum(seen) / (count(*) * r.capacity) AS fill_rate,
       CASE WHEN r.capacity IS NOT NULL THEN count(*) FILTER (seen >= r.capacity) END AS full_games
FROM counted c LEFT JOIN record r ON r.arenaId = c.arenaId WHERE seen IS NOT NULL GROUP BY c.arenaId, c.season, r.name, r.capacity
"""


def league_report(games: DataFrame, histories: DataFrame) -> DataFrame:
    """Games, teams, scoring and attendance by league, season and game type, with all subtotals.

    NULL in one of the three columns covers all its values.  Games are summed per
    combination and teams listed once per combination before the subtotals are formed.
    """
    g = scored_games(games)
    leagues = league_of_team_season(g.select(F.col("hometeamId").alias("teamId"), "season"), histories)
    g = g.join(leagues.withColumnRenamed("teamId", "hometeamId"), ["hometeamId", "season"], "left").select(
        F.coalesce("league", F.lit("unknown")).alias("league"), "season",
        F.coalesce(F.lower(F.trim("gameType")), F.lit("unknown")).alias("game_type"), "hometeamId", "awayteamId",
        (F.col("home_score").cast("bigint") + F.col("away_score")).alias("points"), to_int("attendance").alias("seen"),
    )
    by = ["league", "season", "game_type"]
    sums = g.groupBy(*by).agg(
        F.count("*").alias("games"), F.sum("points").alias("points"), F.count("seen").alias("attendance_games"), F.sum("seen").alias("seen")
    )
    teams = g.select(*by, F.explode(F.array("hometeamId", "awayteamId")).alias("team")).distinct()
    return sums.unionByName(teams, allowMissingColumns=True).cube(*by).agg(
        F.sum("games").alias("games"), F.count_distinct("team").alias("teams"), (F.sum("points") / F.sum("games")).alias("avg_points"),
        F.sum("attendance_games").alias("attendance_games"), F.coalesce(F.sum("seen"), F.lit(0)).alias("total_attendance"),
    )


def league_season_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League, season and game-type report with subtotals and the grand total."""
    return league_report(read_drops(spark, data_dir, "games"), read_drops(spark, data_dir, "team_histories"))


LEAGUE_SEASON_REPORT_SQL = f"""
WITH {SCORED_CTE},
g AS (SELECT coalesce((SELECT max(h.league) FROM team_histories h WHERE h.teamId = s.hometeamId AND {S.i('h.seasonFounded')} <= s.season
                       AND (h.seasonActiveTill IS NULL OR {S.i('h.seasonActiveTill')} >= s.season)), 'unknown') AS league,
             season, coalesce(lower(trim(gameType)), 'unknown') AS game_type, hometeamId, awayteamId,
             home_score::BIGINT + away_score AS points, {S.i('attendance')} AS seen FROM scored s),
sums AS (SELECT league, season, game_type, count(*) AS games, avg(points) AS avg_points, count(seen) AS attendance_games,
                CAST(coalesce(sum(seen), 0) AS BIGINT) AS total_attendance FROM g GROUP BY CUBE (league, season, game_type)),
teams AS (SELECT league, season, game_type, count(DISTINCT team) AS teams
          FROM (SELECT league, season, game_type, unnest([hometeamId, awayteamId]) AS team FROM g) GROUP BY CUBE (league, season, game_type))
SELECT s.league, s.season, s.game_type, s.games, t.teams, s.avg_points, s.attendance_games, s.total_attendance
FROM sums s JOIN teams t ON s.league IS NOT DISTINCT FROM t.league AND s.season IS NOT DISTINCT FROM t.season
     AND s.game_type IS NOT DISTINCT FROM t.game_type
"""
