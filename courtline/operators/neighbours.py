"""Exact k-nearest neighbours without comparing every pair.

Space is halved again and again, at the median of the feature that spreads most, until a
block holds about a thousand points.  The k-th nearest point within its own block gives each
point a radius that its true neighbours cannot lie beyond, so it only visits the blocks whose
bounds come within that radius.  Distances are worked out inside the tasks, and no more than
the k nearest points leave a visited block.  The halving planes are fitted to a sample of
at most `SAMPLE` points; they decide how much work is done, never the result.

Equal points share their neighbours: one of them is searched for, and all are answered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import cut_lineage, share_package_with_workers

POINTS_PER_BLOCK = 1_000
SAMPLE = 100_000
# Most visiting points that one task compares with a block at a time.
VISITORS = 50_000
# Numbers in one matrix of distances.
_MATRIX = 2_000_000


def halving_planes(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The feature and the value at which each block is halved; block i falls into 2i+1 and 2i+2."""
    axes, cuts = np.zeros(2**levels - 1, dtype=int), np.full(2**levels - 1, np.inf)
    inside = {0: sample}
    for block in range(len(axes)):
        points = inside.pop(block)
        if len(points) > 1:
            middle = np.quantile(points, 0.5, axis=0, method="lower")
            axes[block] = np.where(middle < points.max(axis=0), points.std(axis=0), -1.0).argmax()
            cuts[block] = middle[axes[block]]
        above = points[:, axes[block]] > cuts[block]
        inside[2 * block + 1], inside[2 * block + 2] = points[~above], points[above]
    return axes, cuts


def block_of(points: np.ndarray, axes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The block that each point falls into."""
    block = np.zeros(len(points), dtype=int)
    for _ in range((len(axes) + 1).bit_length() - 1):
        block = 2 * block + 1 + (points[np.arange(len(points)), axes[block]] > cuts[block])
    return block


def nearest_in_block(
    queries: np.ndarray, points: np.ndarray, within: np.ndarray, most: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, point, distance) of each query's nearest points, nearest first, ties to the earlier point."""
    step = max(1, _MATRIX // len(points))
    for start in range(0, len(queries), step):
        part = queries[start:start + step]
        squares = np.zeros((len(part), len(points)))
        for a, b in zip(part.T, points.T, strict=True):
            squares += (a[:, None] - b) ** 2
        distances = np.sqrt(squares)
        limit = within[start:start + step]
        if len(points) > most:
            limit = np.minimum(limit, np.partition(distances, most - 1, axis=1)[:, most - 1])
        query, point = np.nonzero(distances <= limit[:, None])
        distance = distances[query, point]
        order = np.lexsort((point, distance, query))
        query, point, distance = query[order], point[order], distance[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < most
        yield query[kept] + start, point[kept], distance[kept]


def _matrix(points: pd.Series) -> np.ndarray:
    return np.stack(points.to_numpy())


def _nearest_distinct(points: DataFrame, most: int, checkpoint) -> DataFrame:
    """(id, neighbour, distance): the nearest points of each of the distinct `points`, itself included."""
    n = points.count()
    sample = points.sample(min(1.0, SAMPLE / n), seed=1).limit(SAMPLE).select("point").toPandas()
    levels = max(0, math.ceil(math.log2(max(1, min(n / POINTS_PER_BLOCK, len(sample) / 16)))))
    axes, cuts = halving_planes(_matrix(sample["point"]), levels) if levels else (np.zeros(0, dtype=int), np.zeros(0))

    @F.pandas_udf("int")
    def block(point: pd.Series) -> pd.Series:
        return pd.Series(block_of(_matrix(point), axes, cuts))

    blocks = checkpoint(points.withColumn("block", block("point")))
    features = range(len(points.first()["point"]))
    bounds = blocks.groupBy("block").agg(
        F.array(*[F.min(F.col("point")[i]) for i in features]).alias("low"), F.array(*[F.max(F.col("point")[i]) for i in features]).alias("high")
    ).toPandas()
    numbers, low, high = bounds["block"].to_numpy(), _matrix(bounds["low"]), _matrix(bounds["high"])

    def visits(rows: pd.DataFrame) -> pd.DataFrame:
        own = _matrix(rows["point"])
        radius = np.full(len(own), np.inf)
        if len(own) >= most:
            for query, _, distance in nearest_in_block(own, own, radius, most):
                radius[query[most - 1::most]] = distance[most - 1::most]
        # Bounds are rounded otherwise than distances.
        reach = (radius * (1 + 1e-9)) ** 2
        visited = []
        for point, furthest in zip(own, reach, strict=True):
            gap = np.maximum(np.maximum(low - point, point - high), 0.0)
            visited.append(numbers[(gap**2).sum(axis=1) <= furthest])
        return pd.DataFrame({"id": rows["id"], "point": rows["point"], "radius": radius, "visited": visited})

    visitors = checkpoint(blocks.groupBy("block").applyInPandas(visits, "id string, point array<double>, radius double, visited array<int>"))
    visitors = visitors.select("id", "point", "radius", F.explode("visited").alias("block"))
    # A block with many visitors is copied to several tasks, which share them out.
    parts = visitors.groupBy("block").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("parts"))
    shared = visitors.join(F.broadcast(parts), "block").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts")
    copies = blocks.join(F.broadcast(parts), "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def meet(guests: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(guests) and len(hosts):
            hosts = hosts.sort_values("id")
            guest_ids, host_ids = guests["id"].to_numpy(), hosts["id"].to_numpy()
            for query, point, distance in nearest_in_block(_matrix(guests["point"]), _matrix(hosts["point"]), guests["radius"].to_numpy(), most):
                found.append(pd.DataFrame({"id": guest_ids[query], "neighbour": host_ids[point], "distance": distance}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "neighbour": [], "distance": []})

    met = shared.groupBy("block", "part").cogroup(copies.groupBy("block", "part")).applyInPandas(meet, "id string, neighbour string, distance double")
    return _first(met, most)


def _first(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy("distance", "neighbour")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def k_nearest(points: DataFrame, id_col: str, features: list[str], k: int, checkpoint=None) -> DataFrame:
    """(id, place, neighbour, distance): each point's k nearest other points.

    Euclidean distance over `features`; ties broken by the neighbour's id.
    """
    spark = points.sparkSession
    share_package_with_workers(spark)
    checkpoint = checkpoint or cut_lineage
    # Without any feature all points are equal.
    place = F.array(*[F.col(c).cast("double") for c in features] or [F.lit(0.0)])
    points = checkpoint(points.select(F.col(id_col).alias("id"), place.alias("point")))
    distinct = checkpoint(points.groupBy("point").agg(F.min("id").alias("first")))
    if distinct.isEmpty():
        return spark.createDataFrame([], f"{id_col} string, place int, neighbour string, distance double")
    members = checkpoint(points.join(distinct, "point").select("id", "first"))
    # A point may be among its own nearest, so one more than k is looked for.
    nearest = _nearest_distinct(distinct.select(F.col("first").alias("id"), "point"), k + 1, checkpoint)
    by_id = Window.partitionBy("first").orderBy("id")
    candidates = members.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1).select(
        F.col("first").alias("near"), F.col("id").alias("neighbour")
    )
    found = nearest.select("id", F.col("neighbour").alias("near"), "distance").join(candidates, "near").select("id", "neighbour", "distance")
    answers = _first(found, k + 1).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias("answers"))
    others = F.slice(F.filter("answers", lambda a: a["neighbour"] != F.col("id")), 1, k)
    each = members.join(answers.withColumnRenamed("id", "first"), "first").select("id", others.alias("others"))
    return each.select("id", F.posexplode("others").alias("before", "answer")).select(
        F.col("id").alias(id_col), (F.col("before") + 1).alias("place"), "answer.neighbour", "answer.distance"
    )
