"""Player analytics over the current version of every box-score line.

"Lines" are the current lines of identified players: per (personId, gameId), personId
not the placeholder `0`, the greatest row of the pair's latest drop
(`courtline.operators.current.current_lines`).  A line is played when its minutes read
as a number above zero.  Seasons run from July 1 to June 30 and take the year they
start in.  Counters are read with the lenient integer rule, so `12.0` counts as 12.

Per-season rankings and percentiles never sort a whole season in one task: values are
first counted per (season, value), which partial aggregation shrinks to the number of
distinct values, and the cut-offs are read from those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import sqltext as S
from courtline.functions import equals_flag, to_date, to_double, to_int
from courtline.functions.parse import narrow_to_int
from courtline.operators.current import current_games, current_lines, latest_players, with_season
from courtline.sources.drops import SOURCE_COLUMNS, read_drops

PS_COLUMNS = SOURCE_COLUMNS["player_statistics"]


def _i0(c: str) -> Column:
    return F.coalesce(to_int(c), F.lit(0))


_COUNTERS = [
    "points", "assists", "blocks", "steals", "reboundsDefensive", "reboundsOffensive",
    "fieldGoalsMade", "fieldGoalsAttempted", "threePointersMade", "threePointersAttempted",
    "freeThrowsMade", "freeThrowsAttempted", "turnovers",
]


_SHOTS = ["points", *[c for c in _COUNTERS if c.endswith(("Made", "Attempted"))]]


def typed_lines(player_statistics: DataFrame, counters: list[str] = _COUNTERS) -> DataFrame:
    """Current lines with the parsed values the analytics use; naming the needed counters saves moving the others."""
    lines = with_season(current_lines(player_statistics, ["gameDate", "home", "win", "numMinutes", *counters]))
    return lines.select(
        "personId", "gameId", "drop_date", "game_date", "season", "home", "win",
        to_double("numMinutes").alias("minutes"),
        (to_double("numMinutes") > 0).alias("played"),
        *[to_int(c).alias(f"n_{c}") for c in counters],
    )


def _lines(spark: SparkSession, data_dir: str, counters: list[str] = _COUNTERS) -> DataFrame:
    return typed_lines(read_drops(spark, data_dir, "player_statistics"), counters)


# DuckDB statement of the current lines with the same parsed values, for checks.
_LINES_SQL = S.latest_greatest("player_statistics", ["personId", "gameId"], PS_COLUMNS, "personId <> '0'")
LINES_CTE = f"""lines AS (
  SELECT personId, gameId, drop_date, home, win, {S.dt('gameDate')} AS game_date,
         {S.season(S.dt('gameDate'))} AS season,
         {S.d('numMinutes')} AS minutes, coalesce({S.d('numMinutes')} > 0, FALSE) AS played,
         {", ".join(f"{S.i(c)} AS n_{c}" for c in ["points", "assists", "blocks", "steals", "reboundsDefensive", "reboundsOffensive", "fieldGoalsMade", "fieldGoalsAttempted", "threePointersMade", "threePointersAttempted", "freeThrowsMade", "freeThrowsAttempted", "turnovers"])}
  FROM {_LINES_SQL})"""


def current_box_scores(player_statistics: DataFrame) -> DataFrame:
    """The current, typed version of every identified player's box-score line."""
    lines = current_lines(player_statistics)
    reb = narrow_to_int((to_int("reboundsDefensive").cast("bigint") + to_int("reboundsOffensive")).cast("double"))
    return lines.select(
        "personId", "gameId", "drop_date",
        to_date("gameDate").alias("game_date"),
        to_double("numMinutes").alias("minutes"),
        to_int("points").alias("points"), to_int("assists").alias("assists"),
        reb.alias("rebounds"),
        to_int("fieldGoalsMade").alias("fgm"), to_int("fieldGoalsAttempted").alias("fga"),
        to_int("threePointersMade").alias("tpm"), to_int("threePointersAttempted").alias("tpa"),
        to_int("freeThrowsMade").alias("ftm"), to_int("freeThrowsAttempted").alias("fta"),
        equals_flag("home", "1").alias("home"), equals_flag("win", "1").alias("won"),
    )


def current_box_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current typed box-score lines of every identified player."""
    return current_box_scores(read_drops(spark, data_dir, "player_statistics"))


CURRENT_BOX_SCORES_SQL = f"""
SELECT personId, gameId, drop_date, {S.dt('gameDate')} AS game_date, {S.d('numMinutes')} AS minutes,
       {S.i('points')} AS points, {S.i('assists')} AS assists,
       {S.i('reboundsDefensive')} + {S.i('reboundsOffensive')} AS rebounds,
       {S.i('fieldGoalsMade')} AS fgm, {S.i('fieldGoalsAttempted')} AS fga,
       {S.i('threePointersMade')} AS tpm, {S.i('threePointersAttempted')} AS tpa,
       {S.i('freeThrowsMade')} AS ftm, {S.i('freeThrowsAttempted')} AS fta,
       coalesce(home = '1', FALSE) AS home, coalesce(win = '1', FALSE) AS won
FROM {_LINES_SQL}
"""


def career_totals(lines: DataFrame) -> DataFrame:
    """Per identified player: played games, minutes and counting totals over all lines."""
    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return lines.groupBy("personId").agg(
        F.count(F.when(F.col("played"), 1)).alias("games_played"),
        F.coalesce(F.sum(F.when(F.col("played"), F.col("minutes"))), F.lit(0.0)).alias("minutes"),
        total("n_points").alias("points"),
        (total("n_reboundsDefensive") + total("n_reboundsOffensive")).alias("rebounds"),
        total("n_assists").alias("assists"),
        total("n_steals").alias("steals"),
        total("n_blocks").alias("blocks"),
        total("n_turnovers").alias("turnovers"),
    )


def player_career_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals of every identified player over all current lines."""
    return career_totals(_lines(spark, data_dir))


PLAYER_CAREER_TOTALS_SQL = f"""
WITH {LINES_CTE}
SELECT personId, count(CASE WHEN played THEN 1 END) AS games_played,
       coalesce(sum(CASE WHEN played THEN minutes END), 0.0) AS minutes,
       CAST(coalesce(sum(n_points), 0) AS BIGINT) AS points,
       CAST(coalesce(sum(n_reboundsDefensive), 0) + coalesce(sum(n_reboundsOffensive), 0) AS BIGINT) AS rebounds,
       CAST(coalesce(sum(n_assists), 0) AS BIGINT) AS assists,
       CAST(coalesce(sum(n_steals), 0) AS BIGINT) AS steals,
       CAST(coalesce(sum(n_blocks), 0) AS BIGINT) AS blocks,
       CAST(coalesce(sum(n_turnovers), 0) AS BIGINT) AS turnovers
FROM lines GROUP BY personId
"""


def season_averages(lines: DataFrame) -> DataFrame:
    """Per player and season with a played game: per-game minutes, points, rebounds, assists."""
    played = lines.where(F.col("played") & F.col("season").isNotNull())
    gp = F.count(F.lit(1))
    return played.groupBy("personId", "season").agg(
        gp.alias("games_played"),
        (F.sum("minutes") / gp).alias("minutes_per_game"),
        (F.sum(F.coalesce("n_points", F.lit(0))) / gp).alias("points_per_game"),
        (F.sum(F.coalesce("n_reboundsDefensive", F.lit(0)).cast("bigint") + F.coalesce("n_reboundsOffensive", F.lit(0))) / gp).alias("rebounds_per_game"),
        (F.sum(F.coalesce("n_assists", F.lit(0))) / gp).alias("assists_per_game"),
    )


def player_season_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game averages of every player in every season played."""
    return season_averages(_lines(spark, data_dir))


PLAYER_SEASON_AVERAGES_SQL = f"""
WITH {LINES_CTE}
SELECT personId, season, count(*) AS games_played, sum(minutes) / count(*) AS minutes_per_game,
       sum(coalesce(n_points, 0)) / count(*) AS points_per_game,
       sum(coalesce(n_reboundsDefensive, 0) + coalesce(n_reboundsOffensive, 0)) / count(*) AS rebounds_per_game,
       sum(coalesce(n_assists, 0)) / count(*) AS assists_per_game
FROM lines WHERE played AND season IS NOT NULL GROUP BY personId, season
"""


def _bigsum(c: str) -> Column:
    return F.sum(c).cast("bigint")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def shooting_splits(lines: DataFrame) -> DataFrame:
    """Per player and season: shooting totals, percentages and true shooting."""
    dated = lines.where(F.col("season").isNotNull())
    s = _bigsum
    agg = dated.groupBy("personId", "season").agg(
        s("n_fieldGoalsMade").alias("fgm"), s("n_fieldGoalsAttempted").alias("fga"),
        s("n_threePointersMade").alias("tpm"), s("n_threePointersAttempted").alias("tpa"),
        s("n_freeThrowsMade").alias("ftm"), s("n_freeThrowsAttempted").alias("fta"),
        s("n_points").alias("points"),
    )
    return agg.select(
        "*",
        _ratio(F.col("fgm"), F.col("fga")).alias("fg_pct"),
        _ratio(F.col("tpm"), F.col("tpa")).alias("tp_pct"),
        _ratio(F.col("ftm"), F.col("fta")).alias("ft_pct"),
        _ratio(F.col("points"), 2 * (F.col("fga") + 0.44 * F.col("fta"))).alias("ts_pct"),
    )


def shooting_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shooting percentages and true shooting of every player per season."""
    return shooting_splits(_lines(spark, data_dir, _SHOTS))


SHOOTING_SPLITS_SQL = f"""
WITH {LINES_CTE},
a AS (SELECT personId, season,
        CAST(sum(n_fieldGoalsMade) AS BIGINT) AS fgm, CAST(sum(n_fieldGoalsAttempted) AS BIGINT) AS fga,
        CAST(sum(n_threePointersMade) AS BIGINT) AS tpm, CAST(sum(n_threePointersAttempted) AS BIGINT) AS tpa,
        CAST(sum(n_freeThrowsMade) AS BIGINT) AS ftm, CAST(sum(n_freeThrowsAttempted) AS BIGINT) AS fta,
        CAST(sum(n_points) AS BIGINT) AS points
      FROM lines WHERE season IS NOT NULL GROUP BY personId, season)
SELECT *, CASE WHEN fga <> 0 THEN fgm / fga END AS fg_pct, CASE WHEN tpa <> 0 THEN tpm / tpa END AS tp_pct,
       CASE WHEN fta <> 0 THEN ftm / fta END AS ft_pct,
       CASE WHEN 2 * (fga + 0.44 * fta) <> 0 THEN points / (2 * (fga + 0.44 * fta)) END AS ts_pct
FROM a
"""


def double_doubles(lines: DataFrame) -> DataFrame:
    """Per player and season: lines, double-doubles and triple-doubles."""
    cats = [
        F.coalesce("n_points", F.lit(0)),
        F.coalesce("n_reboundsDefensive", F.lit(0)).cast("bigint") + F.coalesce("n_reboundsOffensive", F.lit(0)),
        F.coalesce("n_assists", F.lit(0)),
        F.coalesce("n_steals", F.lit(0)),
        F.coalesce("n_blocks", F.lit(0)),
    ]
    tens = sum((F.when(c >= 10, 1).otherwise(0) for c in cats), F.lit(0))
    return (
        lines.where(F.col("season").isNotNull())
        .withColumn("_tens", tens)
        .groupBy("personId", "season")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("_tens") >= 2, 1)).alias("double_doubles"),
            F.count(F.when(F.col("_tens") >= 3, 1)).alias("triple_doubles"),
        )
    )


def double_doubles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double- and triple-doubles of every player per season."""
    return double_doubles(_lines(spark, data_dir))


DOUBLE_DOUBLES_SQL = f"""
WITH {LINES_CTE},
t AS (SELECT personId, season,
        (CASE WHEN coalesce(n_points, 0) >= 10 THEN 1 ELSE 0 END
         + CASE WHEN coalesce(n_reboundsDefensive, 0) + coalesce(n_reboundsOffensive, 0) >= 10 THEN 1 ELSE 0 END
         + CASE WHEN coalesce(n_assists, 0) >= 10 THEN 1 ELSE 0 END
         + CASE WHEN coalesce(n_steals, 0) >= 10 THEN 1 ELSE 0 END
         + CASE WHEN coalesce(n_blocks, 0) >= 10 THEN 1 ELSE 0 END) AS tens
      FROM lines WHERE season IS NOT NULL)
SELECT personId, season, count(*) AS lines, count(CASE WHEN tens >= 2 THEN 1 END) AS double_doubles,
       count(CASE WHEN tens >= 3 THEN 1 END) AS triple_doubles
FROM t GROUP BY personId, season
"""


def top_scorers(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each season's k highest-scoring players by total points, ties at the cut kept.

    place = 1 + the number of players of the season with strictly more points.  Places are
    computed on the per-(season, points) counts, a table bounded by the range of point
    totals, and joined back; no task ever sorts a whole season's players.
    """
    per_player = lines.where(F.col("season").isNotNull()).groupBy("season", "personId").agg(
        F.sum("n_points").cast("bigint").alias("points"), F.count(F.lit(1)).alias("games")
    )
    per_value = per_player.groupBy("season", "points").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("season").orderBy(F.col("points").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    places = per_value.withColumn(
        "place", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int")
    ).where(F.col("place") <= k).select(
        F.col("season").alias("_s"), F.col("points").alias("_p"), "place"
    )
    return per_player.join(
        places, (F.col("season") == F.col("_s")) & F.col("points").eqNullSafe(F.col("_p"))
    ).select("season", "place", "personId", "points", "games")


def top_scorers_per_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten top scorers of every season, ties at the cut kept."""
    return top_scorers(_lines(spark, data_dir))


TOP_SCORERS_PER_SEASON_SQL = f"""
WITH {LINES_CTE},
p AS (SELECT season, personId, CAST(sum(n_points) AS BIGINT) AS points, count(*) AS games
      FROM lines WHERE season IS NOT NULL GROUP BY season, personId),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY points DESC NULLS LAST) AS INTEGER) AS place FROM p)
SELECT season, place, personId, points, games FROM r WHERE place <= 10
"""


def _played_dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("played") & F.col("game_date").isNotNull()).withColumn(
        "pts", F.coalesce("n_points", F.lit(0))
    )


def rolling_points(lines: DataFrame, window_games: int = 5) -> DataFrame:
    """Per played game: mean points over it and the player's previous four played games."""
    w = Window.partitionBy("personId").orderBy("game_date", "gameId").rowsBetween(-(window_games - 1), 0)
    return _played_dated(lines).select(
        "personId", "gameId", "game_date", F.col("pts").alias("points"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_games"),
        F.avg("pts").over(w).alias("rolling_points"),
    )


def player_rolling_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-game rolling scoring average of every played game."""
    return rolling_points(_lines(spark, data_dir))


PLAYER_ROLLING_POINTS_SQL = f"""
WITH {LINES_CTE},
p AS (SELECT personId, gameId, game_date, coalesce(n_points, 0) AS points FROM lines WHERE played AND game_date IS NOT NULL)
SELECT personId, gameId, game_date, points,
       CAST(count(*) OVER w AS INTEGER) AS window_games, avg(points) OVER w AS rolling_points
FROM p WINDOW w AS (PARTITION BY personId ORDER BY game_date, gameId ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def scoring_streaks(lines: DataFrame, threshold: int = 20) -> DataFrame:
    """Each player's longest run of consecutive played games with at least `threshold` points.

    Gaps and islands: within a player's ordered games, hot games of one run share
    (position among all games - position among hot games).
    """
    order = Window.partitionBy("personId").orderBy("game_date", "gameId")
    g = _played_dated(lines).withColumn("_pos", F.row_number().over(order))
    hot = g.where(F.col("pts") >= threshold)
    hot = hot.withColumn("_run", F.col("_pos") - F.row_number().over(order))
    runs = hot.groupBy("personId", "_run").agg(
        F.count(F.lit(1)).alias("longest"),
        F.min(F.struct("game_date", "gameId")).alias("_s"),
        F.max(F.struct("game_date", "gameId")).alias("_e"),
    )
    best = runs.groupBy("personId").agg(
        F.max(F.struct(F.col("longest"), F.struct(F.lit(0) - F.col("_run")).alias("_early"), "_s", "_e")).alias("_b")
    )
    return best.select(
        "personId", F.col("_b.longest").cast("int").alias("longest"),
        F.col("_b._s.game_date").alias("streak_start"), F.col("_b._e.game_date").alias("streak_end"),
    )


def scoring_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest 20-point streak of every player who had one."""
    return scoring_streaks(_lines(spark, data_dir))


SCORING_STREAKS_SQL = f"""
WITH {LINES_CTE},
p AS (SELECT personId, gameId, game_date, coalesce(n_points, 0) AS pts,
             row_number() OVER (PARTITION BY personId ORDER BY game_date, gameId) AS pos
      FROM lines WHERE played AND game_date IS NOT NULL),
h AS (SELECT *, pos - row_number() OVER (PARTITION BY personId ORDER BY game_date, gameId) AS run FROM p WHERE pts >= 20),
r AS (SELECT personId, run, count(*) AS longest, min(game_date) AS s, max(game_date) AS e, min(pos) AS first_pos
      FROM h GROUP BY personId, run),
b AS (SELECT *, row_number() OVER (PARTITION BY personId ORDER BY longest DESC, first_pos) AS rn FROM r)
SELECT personId, CAST(longest AS INTEGER) AS longest, s AS streak_start, e AS streak_end FROM b WHERE rn = 1
"""


def outliers(lines: DataFrame, min_games: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Played lines scoring more than `sigmas` sample deviations above the player's mean.

    Only players with at least `min_games` played lines; players with no spread give none.
    """
    w = Window.partitionBy("personId")
    p = lines.where(F.col("played")).withColumn("pts", F.coalesce("n_points", F.lit(0)))
    stats = p.select(
        "personId", "gameId", F.col("pts").alias("points"),
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("pts").over(w).alias("player_mean"),
        F.stddev_samp("pts").over(w).alias("player_sd"),
    )
    return stats.where(
        (F.col("_n") >= min_games) & (F.col("player_sd") > 0)
        & (F.col("points") > F.col("player_mean") + sigmas * F.col("player_sd"))
    ).drop("_n")


def box_score_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines where a player scored far above their own usual level."""
    return outliers(_lines(spark, data_dir))


BOX_SCORE_OUTLIERS_SQL = f"""
WITH {LINES_CTE},
p AS (SELECT personId, gameId, coalesce(n_points, 0) AS points FROM lines WHERE played),
s AS (SELECT *, count(*) OVER w AS n, avg(points) OVER w AS player_mean, stddev_samp(points) OVER w AS player_sd
      FROM p WINDOW w AS (PARTITION BY personId))
SELECT personId, gameId, points, player_mean, player_sd FROM s
WHERE n >= 10 AND player_sd > 0 AND points > player_mean + 3 * player_sd
"""


def exact_percentiles(values: DataFrame, group: str, value: str, ps: dict[str, float]) -> DataFrame:
    """Per group: the count and, for each p, the smallest value with at least p of all <= it.

    Values are counted per (group, value) first, which partial aggregation reduces to the
    number of distinct values; the cumulative counts over that small table locate each
    percentile, so no group is sorted or collected in one task.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(group)
    cum = counts.withColumn("_cum", F.sum("_n").over(upto)).withColumn("_tot", F.sum("_n").over(total))
    aggs = [F.first("_tot").alias("lines")]
    for name, p in ps.items():
        aggs.append(F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_tot"), F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def minutes_percentiles(lines: DataFrame) -> DataFrame:
    """Exact 50th, 90th and 99th percentiles of minutes per played line, per season."""
    vals = lines.where(F.col("played") & F.col("season").isNotNull()).select("season", "minutes")
    out = exact_percentiles(vals, "season", "minutes", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.select("season", F.col("lines").cast("bigint"), "p50", "p90", "p99")


def minutes_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minutes percentiles per season."""
    return minutes_percentiles(_lines(spark, data_dir))


MINUTES_PERCENTILES_SQL = f"""
WITH {LINES_CTE},
v AS (SELECT season, minutes FROM lines WHERE played AND season IS NOT NULL),
c AS (SELECT season, minutes, count(*) AS n FROM v GROUP BY season, minutes),
cum AS (SELECT *, sum(n) OVER (PARTITION BY season ORDER BY minutes) AS cn, sum(n) OVER (PARTITION BY season) AS tot FROM c)
SELECT season, CAST(max(tot) AS BIGINT) AS lines,
       min(CASE WHEN cn >= 0.5 * tot THEN minutes END) AS p50,
       min(CASE WHEN cn >= 0.9 * tot THEN minutes END) AS p90,
       min(CASE WHEN cn >= 0.99 * tot THEN minutes END) AS p99
FROM cum GROUP BY season
"""


def approx_points_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per season: exact played-line count and approximate 50/90/99% points quantiles.

    `percentile_approx` keeps a mergeable summary per partition; its rank error is about
    1 / accuracy of the line count.
    """
    p = lines.where(F.col("played") & F.col("season").isNotNull()).withColumn(
        "pts", F.coalesce("n_points", F.lit(0))
    )
    q = p.groupBy("season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("pts", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "season", "lines", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


def approx_points_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate points quantiles per season."""
    return approx_points_quantiles(_lines(spark, data_dir))


def approx_distinct_players(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per season: HyperLogLog++ estimate of distinct players with a line (relative sd `rsd`)."""
    return lines.where(F.col("season").isNotNull()).groupBy("season").agg(
        F.approx_count_distinct("personId", rsd).cast("double").alias("players_estimate")
    )


def approx_distinct_players_per_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per season."""
    return approx_distinct_players(_lines(spark, data_dir))


# Reproducible sampling: a line is kept when a seeded hash of its key falls below the rate.
SAMPLE_RATE = 0.01
SAMPLE_SEED = 42


def sample_lines(lines: DataFrame, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED) -> DataFrame:
    """About `rate` of the dated lines, each kept independently by a seeded hash of its key.

    The decision depends only on the line's key and the seed, never on partitioning or
    task order, so the same seed gives the same sample on any cluster.
    """
    u = (F.abs(F.xxhash64(F.lit(seed), "personId", "gameId")) % 1_000_000_007) / F.lit(1_000_000_007.0)
    return lines.where(F.col("season").isNotNull() & (u < rate)).select(
        "personId", "gameId", "season", F.col("n_points").alias("points")
    )


def stratified_line_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-in-a-hundred sample of current lines from every season."""
    return sample_lines(_lines(spark, data_dir))


def debuts(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Each player's first game (date, least gameId that day), birth date and age then."""
    first = lines.where(F.col("game_date").isNotNull()).groupBy("personId").agg(
        F.min(F.struct("game_date", "gameId")).alias("_f")
    )
    born = latest_players(players).select("personId", to_date("birthdate").alias("birth_date"))
    out = first.join(born, "personId", "left").select(
        "personId", F.col("_f.game_date").alias("debut"), F.col("_f.gameId").alias("debut_game"), "birth_date"
    )
    before_birthday = (F.month("debut") < F.month("birth_date")) | (
        (F.month("debut") == F.month("birth_date")) & (F.dayofmonth("debut") < F.dayofmonth("birth_date"))
    )
    age = F.year("debut") - F.year("birth_date") - F.when(before_birthday, 1).otherwise(0)
    return out.withColumn("age_years", age.cast("int"))


def player_debuts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First game and age at debut of every identified player."""
    return debuts(_lines(spark, data_dir), read_drops(spark, data_dir, "players"))


_PLAYERS_LATEST_SQL = S.latest_greatest("players", ["personId"], SOURCE_COLUMNS["players"])

PLAYER_DEBUTS_SQL = f"""
WITH {LINES_CTE},
f AS (SELECT personId, min(game_date) AS debut FROM lines WHERE game_date IS NOT NULL GROUP BY personId),
g AS (SELECT f.personId, f.debut, min(l.gameId) AS debut_game FROM f JOIN lines l ON l.personId = f.personId AND l.game_date = f.debut GROUP BY f.personId, f.debut),
b AS (SELECT personId, {S.dt('birthdate')} AS birth_date FROM {_PLAYERS_LATEST_SQL})
SELECT g.personId, g.debut, g.debut_game, b.birth_date,
       CAST(year(g.debut) - year(b.birth_date)
            - CASE WHEN month(g.debut) < month(b.birth_date) OR (month(g.debut) = month(b.birth_date) AND day(g.debut) < day(b.birth_date)) THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM g LEFT JOIN b ON g.personId = b.personId
"""


def country_representation(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Distinct players with a played line per season and normalised home country."""
    country = latest_players(players).select(
        "personId", F.upper(F.trim("country")).alias("_c")
    )
    played = lines.where(F.col("played") & F.col("season").isNotNull()).select("personId", "season")
    joined = played.join(country, "personId", "left").withColumn(
        "country", F.when(F.col("_c").isNull() | (F.col("_c") == ""), F.lit("UNKNOWN")).otherwise(F.col("_c"))
    )
    return joined.groupBy("season", "country").agg(F.countDistinct("personId").alias("players"))


def country_representation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with a played game per season and home country."""
    return country_representation(_lines(spark, data_dir), read_drops(spark, data_dir, "players"))


COUNTRY_REPRESENTATION_SQL = f"""
WITH {LINES_CTE},
c AS (SELECT personId, upper(trim(country)) AS c FROM {_PLAYERS_LATEST_SQL})
SELECT l.season, CASE WHEN c.c IS NULL OR c.c = '' THEN 'UNKNOWN' ELSE c.c END AS country,
       count(DISTINCT l.personId) AS players
FROM lines l LEFT JOIN c ON l.personId = c.personId
WHERE l.played AND l.season IS NOT NULL GROUP BY ALL
"""


def _line_team(lines: DataFrame, games: DataFrame) -> DataFrame:
    g = current_games(games).select(
        F.col("gameId").alias("_gid"), F.col("hometeamId").alias("_g_home"),
        F.col("awayteamId").alias("_g_away"), F.col("gameType").alias("_g_type"),
    )
    j = lines.join(g, lines["gameId"] == g["_gid"], "left")
    team = F.when(F.col("home") == "1", F.col("_g_home")).when(F.col("home") == "0", F.col("_g_away"))
    opp = F.when(F.col("home") == "1", F.col("_g_away")).when(F.col("home") == "0", F.col("_g_home"))
    return j.withColumn("team_id", team).withColumn("opponent_id", opp)


def player_team_seasons(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Which team each player played for per season, with games and first and last dates."""
    t = _line_team(lines.where(F.col("season").isNotNull()), games).where(F.col("team_id").isNotNull())
    return t.groupBy("personId", "season", F.col("team_id").alias("teamId")).agg(
        F.count(F.lit(1)).alias("games"), F.min("game_date").alias("first_game"), F.max("game_date").alias("last_game")
    )


def player_team_seasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player, season and team with game counts and first and last game dates."""
    return player_team_seasons(_lines(spark, data_dir, []), read_drops(spark, data_dir, "games"))


_GAMES_CURRENT_SQL = """(SELECT * FROM (SELECT DISTINCT * FROM games g
   WHERE drop_date = (SELECT max(drop_date) FROM games h WHERE h.gameId = g.gameId))
   QUALIFY count(*) OVER (PARTITION BY gameId) = 1)"""

PLAYER_TEAM_SEASONS_SQL = f"""
WITH {LINES_CTE},
g AS {_GAMES_CURRENT_SQL},
t AS (SELECT l.personId, l.season, l.game_date,
             CASE WHEN l.home = '1' THEN g.hometeamId WHEN l.home = '0' THEN g.awayteamId END AS teamId
      FROM lines l LEFT JOIN g ON l.gameId = g.gameId WHERE l.season IS NOT NULL)
SELECT personId, season, teamId, count(*) AS games, min(game_date) AS first_game, max(game_date) AS last_game
FROM t WHERE teamId IS NOT NULL GROUP BY personId, season, teamId
"""


def wide_game_facts(player_statistics: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Current lines with their player's and game's attributes in one wide row."""
    lines = current_lines(player_statistics, ["gameDate", "home", "win", "numMinutes", "points"]).withColumnRenamed("gameDate", "_line_date")
    p = latest_players(players).select(
        F.col("personId").alias("_pid"),
        F.concat(F.col("firstName"), F.lit(" "), F.col("lastName")).alias("full_name"),
        F.trim("country").alias("home_country"),
        F.round(to_double("height") * 2.54, 2).alias("height_cm"),
    )
    t = _line_team(lines, games)
    j = t.join(p, t["personId"] == p["_pid"], "left")
    return j.select(
        "personId", "gameId", to_date("_line_date").alias("game_date"),
        F.trim("_g_type").alias("game_type"), "team_id", "opponent_id", "full_name", "home_country",
        "height_cm", to_int("points").alias("points"), to_double("numMinutes").alias("minutes"),
        equals_flag("win", "1").alias("won"),
    )


def wide_game_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide reporting rows of every current box-score line."""
    return wide_game_facts(*(read_drops(spark, data_dir, t) for t in ["player_statistics", "players", "games"]))


WIDE_GAME_FACTS_SQL = f"""
WITH l AS {_LINES_SQL}, g AS {_GAMES_CURRENT_SQL}, p AS {_PLAYERS_LATEST_SQL}
SELECT l.personId, l.gameId, {S.dt('l.gameDate')} AS game_date, trim(g.gameType) AS game_type,
       CASE WHEN l.home = '1' THEN g.hometeamId WHEN l.home = '0' THEN g.awayteamId END AS team_id,
       CASE WHEN l.home = '1' THEN g.awayteamId WHEN l.home = '0' THEN g.hometeamId END AS opponent_id,
       p.firstName || ' ' || p.lastName AS full_name, trim(p.country) AS home_country,
       {S.round2(S.d('p.height') + ' * 2.54')} AS height_cm, {S.i('l.points')} AS points,
       {S.d('l.numMinutes')} AS minutes, coalesce(l.win = '1', FALSE) AS won
FROM l LEFT JOIN g ON l.gameId = g.gameId LEFT JOIN p ON l.personId = p.personId
"""


def teammate_components(lines: DataFrame, checkpoint=None) -> DataFrame:
    """Connected components of the played-together graph of identified players.

    Players are linked when they have lines in the same game with the same home flag.
    Each (game, side) contributes a star to its least player instead of every pair, so
    the edges grow with the lines, not with the square of a roster.
    """
    hub = F.min("personId").over(Window.partitionBy("gameId", "home"))
    # A line without a home flag links nobody, but its player still has a row.
    star = lines.select(
        F.col("personId").alias("src"), F.when(F.col("home").isNotNull(), hub).otherwise(F.col("personId")).alias("dst")
    ).distinct()
    from courtline.operators.graph import connected_components

    comps = connected_components(star, checkpoint=checkpoint)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("vertex").alias("personId"), "component", "size")


def teammate_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of players who played on the same side of a game."""
    return teammate_components(_lines(spark, data_dir))


# Per-game means used to compare players, and the minimum played games to be compared.
SIMILARITY_FEATURES = ["n_points", "rebounds", "n_assists", "n_steals", "n_blocks",
                       "n_threePointersAttempted", "n_freeThrowsAttempted", "minutes"]
SIMILARITY_MIN_GAMES = 20


def similar_players(lines: DataFrame, k: int = 5, checkpoint=None) -> DataFrame:
    """Each regular player's k most similar others by standardised per-game statistics.

    Regular players have at least 20 played lines.  Each per-game mean is standardised by
    its mean and population deviation over these players; features without spread are left
    out.  The search is exact (`courtline.operators.neighbours.k_nearest`).
    """
    from courtline.operators.neighbours import k_nearest

    played = lines.where(F.col("played")).withColumn(
        "rebounds", F.coalesce("n_reboundsDefensive", F.lit(0)).cast("bigint") + F.coalesce("n_reboundsOffensive", F.lit(0))
    )
    means = played.groupBy("personId").agg(
        F.count(F.lit(1)).alias("_games"),
        *[F.avg(F.coalesce(c, F.lit(0))).alias(c) for c in SIMILARITY_FEATURES],
    ).where(F.col("_games") >= SIMILARITY_MIN_GAMES)
    # One row per player from here on: materialise it once for the passes that follow.
    means = (checkpoint or (lambda df: df.cache()))(means)
    moments = means.agg(*[F.avg(c).alias(f"m_{c}") for c in SIMILARITY_FEATURES],
                        *[F.stddev_pop(c).alias(f"s_{c}") for c in SIMILARITY_FEATURES]).first()
    kept = [c for c in SIMILARITY_FEATURES if moments[f"s_{c}"] and moments[f"s_{c}"] > 0]
    scaled = means.select(
        "personId", *[((F.col(c) - F.lit(moments[f"m_{c}"])) / F.lit(moments[f"s_{c}"])).alias(f"z{i}") for i, c in enumerate(kept)]
    )
    return k_nearest(scaled, "personId", [f"z{i}" for i in range(len(kept))], k, checkpoint=checkpoint)


def similar_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most similar other players of every regular player."""
    from courtline.session import cut_lineage

    return similar_players(_lines(spark, data_dir), checkpoint=cut_lineage)
