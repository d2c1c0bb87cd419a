"""Pairs of texts at most two edits apart, without comparing all with all.

One edit spoils at most two letter pairs, so of a text's five rarest pairs one at least stands in
every text two edits away, near the same place and among that text's own rarest ones if these reach
as far.  Texts too short for five pairs also meet under what is left after taking out up to two letters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
PREFIX = 2 * MOST_EDITS + 1


def near_texts(texts: DataFrame) -> DataFrame:
    """(kind, a, b, distance) of different texts of a kind at distance 1 or 2, a before b in code-point order.

    `texts` holds distinct rows (kind, text).  Every such pair appears once; distances count
    code points put in, left out or replaced.
    """
    length = F.length("text")
    pairs = texts.where(length > 1).select("kind", "text", F.posexplode(F.expr("transform(sequence(1, length(text) - 1), i -> substring(text, i, 2))")).alias("place", "gram"))
    frequency = pairs.groupBy("kind", "gram").agg(F.countDistinct("text").alias("n"))
    ordered = pairs.join(frequency, ["kind", "gram"]).groupBy("kind", "text").agg(F.array_sort(F.collect_list(F.struct("n", "gram", "place"))).alias("grams"))
    last = F.get("grams", F.least(F.size("grams"), F.lit(PREFIX)) - 1)
    prefix = ordered.withColumn("last", last).select("kind", "text", F.explode(
        F.filter("grams", lambda g: F.struct(g["n"], g["gram"]) <= F.struct("last.n", "last.gram"))
    ).alias("g")).select("kind", "text", "g.gram", "g.place")
    # A text with fewer pairs than the prefix needs has at most five letters.
    short = texts.where(length <= PREFIX).withColumn("left", F.array("text"))
    fewer = "array_distinct(flatten(transform(left, t -> transform(sequence(1, greatest(length(t), 1)), i -> concat(substring(t, 1, i - 1), substring(t, i + 1))))))"
    for _ in range(MOST_EDITS):
        short = short.withColumn("left", F.array_union("left", F.expr(fewer)))
    # The mark keeps these keys apart from letter pairs; their place never matters.
    short = short.select("kind", "text", F.explode(F.transform("left", lambda t: F.concat(F.lit("short:"), t))).alias("gram"), F.lit(0).alias("place"))
    keys = prefix.unionByName(short)
    a, b = (keys.select("kind", "gram", F.col("text").alias(name), F.col("place").alias(f"place_{name}")) for name in "ab")
    met = a.join(b, ["kind", "gram"]).where(
        (F.col("a") < F.col("b")) & (F.abs(F.col("place_a") - F.col("place_b")) <= MOST_EDITS)
        & (F.abs(F.length("a") - F.length("b")) <= MOST_EDITS) & (F.levenshtein("a", "b", MOST_EDITS) >= 1)
    )
    return met.select("kind", "a", "b").distinct().withColumn("distance", F.levenshtein("a", "b"))
