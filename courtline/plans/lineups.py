"""Who plays together: groups of teammates and how far the links between teammates reach."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators.current import current_lines
from courtline.plans.player_impact import played_sides
from courtline.plans.team_stats import scored_games
from courtline.session import run_dir, save_and_read, share_package_with_workers
from courtline.sources.drops import read_drops

LEAST_GAMES_TOGETHER = 20
LEAST_PLAYERS = 3
#: Standard error of the reach about 2.3 %.
REACH_LOG_SIZE = 11


def frequent_groups(games_of: dict[str, int], least_games: int, least_players: int) -> Iterator[tuple[list[str], int]]:
    """Every group of players with enough games together, and those games as a bit mask.

    `games_of` maps a player to the games played, one bit each.  A group grows by players later in
    order for as long as enough games are left, so no group is met twice and none below the limit is grown.
    """
    players = sorted(p for p, games in games_of.items() if games.bit_count() >= least_games)
    open_groups = [([p], i, games_of[p]) for i, p in enumerate(players)]
    while open_groups:
        group, last, games = open_groups.pop()
        if len(group) >= least_players:
            yield group, games
        for i in range(last + 1, len(players)):
            shared = games & games_of[players[i]]
            if shared.bit_count() >= least_games:
                open_groups.append(([*group, players[i]], i, shared))


def _cores_of_team(keys: tuple, lines: pd.DataFrame) -> Iterator[pd.DataFrame]:
    season, team = keys
    games = lines.groupby(["gameId", "at_home"], sort=True)["margin"].first()
    bit = {game: i for i, game in enumerate(games.index)}
    margins = games.to_numpy()
    games_of: dict[str, int] = {}
    for person, game, at_home in zip(lines["personId"], lines["gameId"], lines["at_home"], strict=True):
        games_of[person] = games_of.get(person, 0) | 1 << bit[game, at_home]
    # Sums over a mask of games come from the binary digits of the margins, raised to be positive.
    least = int(margins.min())
    digits = [sum(1 << i for i, m in enumerate(margins) if int(m) - least >> d & 1) for d in range(int(margins.max() - least).bit_length())]
    won = sum(1 << i for i, m in enumerate(margins) if m > 0)
    columns = ["season", "teamId", "players", "size", "games", "wins", "avg_margin"]
    rows = []
    for group, mask in frequent_groups(games_of, LEAST_GAMES_TOGETHER, LEAST_PLAYERS):
        n = mask.bit_count()
        total = sum((mask & digit).bit_count() << d for d, digit in enumerate(digits)) + least * n
        rows.append((season, team, group, len(group), n, (mask & won).bit_count(), total / n))
        if len(rows) == 10_000:
            yield pd.DataFrame(rows, columns=columns)
            rows = []
    yield pd.DataFrame(rows, columns=columns)


def lineup_cores(player_statistics: DataFrame, games: DataFrame) -> DataFrame:
    """Groups of three or more players with at least twenty games together for a team in a season, with results.

    A task looks at one team's season, whose games are few however large the table.
    """
    share_package_with_workers(games.sparkSession)
    home_margin = F.col("home_score").cast("bigint") - F.col("away_score")
    records = scored_games(games).select("gameId", "season", "hometeamId", "awayteamId", home_margin.alias("home_margin"))
    lines = played_sides(player_statistics).join(records, "gameId").select(
        "season", F.when(F.col("at_home"), F.col("hometeamId")).otherwise(F.col("awayteamId")).alias("teamId"), "gameId", "personId", "at_home",
        F.when(F.col("at_home"), F.col("home_margin")).otherwise(-F.col("home_margin")).alias("margin"),
    ).where("teamId IS NOT NULL")

    def cores(keys: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _cores_of_team(keys, pd.concat(batches))

    return lines.groupBy("season", "teamId").applyInPandas(
        cores, "season int, teamId string, players array<string>, size int, games bigint, wins bigint, avg_margin double"
    )


def lineup_cores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of teammates who often play together, with their team's results."""
    return lineup_cores(read_drops(spark, data_dir, "player_statistics"), read_drops(spark, data_dir, "games"))


def teammate_reach(player_statistics: DataFrame, most_steps: int = 6) -> DataFrame:
    """Estimates of how many players each player is linked to within 1, 2, ... steps from teammate to teammate.

    Every player keeps a sketch of the players reached.  A step merges the sketches of all teammates, so
    nothing but sketches travels along the links, however many players they stand for.  Players who share
    teammates are kept in one place, where most of the sketches that a player receives are merged.
    """
    def save(df: DataFrame) -> DataFrame:
        return save_and_read(df, run_dir(df.sparkSession, "reach"))

    sides = current_lines(player_statistics, ["home"]).drop("drop_date")
    # Games with the same least player mostly repeat the same pairs, which are dropped before they travel.
    least = F.min("personId").over(Window.partitionBy("gameId", "home"))
    near = sides.where("home IS NOT NULL").withColumn("least", least).repartition("least")
    together = near.join(near.withColumnRenamed("personId", "mate"), ["least", "gameId", "home"]).select("personId", "mate")
    # A side without a home text links nobody, but its players still have rows.
    links = save(together.union(sides.select("personId", F.col("personId").alias("mate"))).distinct())
    circles = links.groupBy("personId").agg(F.min("mate").alias("circle"))
    circles = save(links.join(circles.withColumnRenamed("personId", "mate"), "mate").groupBy("personId").agg(F.min("circle").alias("circle")))
    by_circle = save(links.join(circles.withColumnRenamed("personId", "mate"), "mate"))
    reached = links.groupBy("personId").agg(F.hll_sketch_agg("mate", REACH_LOG_SIZE).alias("reached"))
    estimate = (F.hll_sketch_estimate("reached") - 1).cast("double")
    reached = save(reached.withColumn("estimates", F.array(estimate)).join(circles, "personId"))
    for _ in range(most_steps - 1):
        sent = reached.select("circle", F.col("personId").alias("mate"), "reached").repartition("circle")
        further = by_circle.repartition("circle").join(sent, ["circle", "mate"]).groupBy("personId").agg(F.hll_union_agg("reached").alias("reached"))
        # Reach never falls, whatever the estimates do.
        longer = F.concat("estimates", F.array(F.greatest(estimate, F.element_at("estimates", -1))))
        reached = save(further.join(reached.select("personId", "circle", "estimates"), "personId").select("personId", "circle", "reached", longer.alias("estimates")))
    return reached.select("personId", F.posexplode("estimates").alias("before", "players_estimate")).select(
        "personId", (F.col("before") + 1).alias("steps"), "players_estimate"
    )


def teammate_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every player's reach in the network of teammates."""
    return teammate_reach(read_drops(spark, data_dir, "player_statistics"))
