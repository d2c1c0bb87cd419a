"""One canonical id per person, although people register twice and ids are spelt in two ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import to_date
from courtline.functions.names import name_key
from courtline.operators.current import UNKNOWN_PERSON, latest_greatest
from courtline.operators.graph import connected_components
from courtline.session import cut_lineage, run_dir
from courtline.sources.drops import read_drops


def _plain_id() -> F.Column:
    return F.regexp_replace("personId", r"\.0$", "")


def canonical_ids(players: DataFrame, player_statistics: DataFrame) -> DataFrame:
    """(personId, canonical_id, ids) of every id but the placeholder's.

    Ids belong to one person when they differ only by a trailing `.0`, or when their latest
    player records share a normalised name and birth date; this carries over from id to id.
    The person's least id is canonical.  Each id is linked to the least one that shares
    the property, so links grow with the ids, not with pairs of them.
    """
    ids = players.select("personId").union(player_statistics.select("personId")).distinct()
    spelt = ids.select("personId", _plain_id().alias("plain")).where(F.col("plain") != UNKNOWN_PERSON)
    named = latest_greatest(players, ["personId"]).where(_plain_id() != UNKNOWN_PERSON).select(
        "personId", name_key("firstName", "lastName").alias("name"), to_date("birthdate").alias("born")
    ).where("name IS NOT NULL AND born IS NOT NULL")

    def links(rows: DataFrame, shared: list[str]) -> DataFrame:
        least = rows.groupBy(*shared).agg(F.min("personId").alias("least"))
        return rows.join(least, shared).select("personId", "least")

    people = connected_components(links(spelt, ["plain"]).union(links(named, ["name", "born"])), "personId", "least")
    sizes = people.groupBy("component").agg(F.count("*").alias("ids"))
    return people.join(sizes, "component").select(F.col("vertex").alias("personId"), F.col("component").alias("canonical_id"), "ids")


def with_canonical_ids(lines: DataFrame, canonical: DataFrame) -> DataFrame:
    """Every line with its `canonical_id`; lines of the placeholder keep its id and are not joined."""
    unknown = _plain_id() == UNKNOWN_PERSON
    known = lines.where(~unknown).join(canonical.select("personId", "canonical_id"), "personId", "left")
    return known.unionByName(lines.where(unknown).withColumn("canonical_id", F.lit(UNKNOWN_PERSON)))


def unify_player_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical id of every id; writes all box-score lines with it to the shared folder."""
    lines = read_drops(spark, data_dir, "player_statistics")
    canonical = cut_lineage(canonical_ids(read_drops(spark, data_dir, "players"), lines))
    with_canonical_ids(lines, canonical).write.parquet(f"{run_dir(spark, 'player-ids')}/player_statistics")
    return canonical
