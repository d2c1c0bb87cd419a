"""Graph operators on DataFrames: connected components and per-component solvers.

Connected components use minimum-label propagation with pointer jumping: every round
each vertex takes the least label among itself and its neighbours, then the label of its
label.  A hub vertex only skews one side of a join, which adaptive execution splits; no
vertex's neighbourhood is ever gathered into one task.  Each round is checkpointed to
the shared folder so lineage stays short.

Leagues never play each other, so the team graph falls apart into league-sized
components; sequential or dense computations (Elo, PageRank, least squares) then run
per component in parallel with `applyInPandas`, each group bounded by a league's games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import cut_lineage


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", checkpoint=None
) -> DataFrame:
    """(vertex, component) where component is the least vertex id of its component.

    `edges` holds undirected links; self-links add isolated vertices.  Vertex ids are
    compared with their natural order (code-point order for text).
    """
    checkpoint = checkpoint or cut_lineage
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    und = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    und = checkpoint(und)
    labels = und.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")).select(
        F.col("a").alias("v"), "label"
    )
    labels = checkpoint(labels)
    while True:
        spread = (
            und.join(labels.select(F.col("v").alias("b"), F.col("label").alias("nl")), "b")
            .groupBy("a")
            .agg(F.min("nl").alias("nl"))
            .select(F.col("a").alias("v"), "nl")
        )
        step = labels.join(spread, "v", "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        jumped = step.alias("s").join(
            step.select(F.col("v").alias("lv"), F.col("label").alias("ll")),
            F.col("s.label") == F.col("lv"), "left",
        ).select(F.col("v"), F.least(F.col("label"), F.coalesce(F.col("ll"), F.col("label"))).alias("label"))
        jumped = checkpoint(jumped)
        changed = jumped.join(labels.select("v", F.col("label").alias("old")), "v").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
