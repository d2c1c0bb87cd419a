"""Games at which a player's scoring level changed for good.

A career is divided into stretches of even form.  Every division has a cost: how far the points lie
from their stretch's mean, plus a price per stretch that keeps chance swings from counting.  The cheapest
of all divisions is found exactly, from the last game backwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import to_date, to_double, to_int
from courtline.operators.current import current_lines
from courtline.session import share_package_with_workers
from courtline.sources.drops import read_drops

LEAST_GAMES = 10
#: Costs that differ by less than this share of the whole count as equal.
EQUAL = 1e-10


def even_stretches(points: np.ndarray) -> list[int]:
    """Lengths of the stretches of the cheapest division; among equals the fewest, then the longest first ones."""
    n = len(points)
    if n < 2 * LEAST_GAMES:
        return [n]
    values = points.astype(float) - round(float(points.mean()))
    sums, squares = (np.append(0.0, np.cumsum(v)) for v in (values, values**2))
    spread = squares[-1] - sums[-1] ** 2 / n
    price, room = 2 * spread / n * np.log(n), EQUAL * spread
    cost, stretches, ahead = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    games = np.arange(n + 1)
    for start in range(n - LEAST_GAMES, -1, -1):
        first = start + LEAST_GAMES
        within = squares[first:] - squares[start] - (sums[first:] - sums[start]) ** 2 / games[LEAST_GAMES : n + 1 - start]
        total = within + price + cost[first:]
        cheap = np.flatnonzero(total <= total.min() + room)
        if len(cheap) > 1:
            counts = stretches[first:][cheap]
            cheap = cheap[counts == counts.min()]
        stop = first + cheap[-1]
        ahead[start], cost[start], stretches[start] = stop, total[cheap[-1]], stretches[stop] + 1
    lengths, start = [], 0
    while start < n:
        lengths.append(int(ahead[start]) - start)
        start = int(ahead[start])
    return lengths


def _divide_career(games: pa.Table) -> pa.Table:
    games = games.sort_by([("game_date", "ascending"), ("gameId", "ascending")])
    points, dates = games["points"].to_numpy(), games["game_date"]
    lengths = np.array(even_stretches(points))
    stops = np.cumsum(lengths)
    starts = stops - lengths
    return pa.table({
        "personId": games["personId"].take(np.zeros(len(lengths), int)), "stretch": np.arange(1, len(lengths) + 1, dtype="int32"),
        "first_game": dates.take(starts), "last_game": dates.take(stops - 1), "games": lengths,
        "avg_points": np.add.reduceat(points, starts) / lengths,
    })


def form_breaks(player_statistics: DataFrame) -> DataFrame:
    """The stretches of even form of every identified player; a group is one career, so it stays small.

    Games without time on court or without a readable date do not count; missing points count as none.
    """
    share_package_with_workers(player_statistics.sparkSession)
    minutes = to_double("numMinutes")
    lines = current_lines(player_statistics, ["gameDate", "numMinutes", "points"]).where((minutes > 0) & (minutes < float("inf"))).select(
        "personId", "gameId", to_date("gameDate").alias("game_date"), F.coalesce(to_int("points"), F.lit(0)).cast("bigint").alias("points")
    ).where("game_date IS NOT NULL")
    return lines.groupBy("personId").applyInArrow(
        _divide_career, "personId string, stretch int, first_game date, last_game date, games bigint, avg_points double"
    )


def form_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every player's career into stretches of even scoring."""
    return form_breaks(read_drops(spark, data_dir, "player_statistics"))
