"""Staging transforms: raw text rows of a load date into typed, keyed star-schema rows.

Each transform is `DataFrame -> DataFrame` with no I/O.  Input rows are raw-layer rows:
the source columns as text plus `dwh_date`.  A transform keeps the row's `dwh_date`, so it
types one day's rows or many days' rows at once; the daily load filters to its date first.

Keys are 32-bit Murmur3 hashes of the natural-key text (see `courtline.functions.keys`).
Numbers are parsed leniently: junk becomes NULL and never fails a load.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import (
    composite_key,
    equals_flag,
    feet_inches,
    flags_to_labels,
    full_name,
    inches_to_cm,
    pounds_to_kg,
    surrogate_key,
    to_boolean,
    to_date,
    to_double,
    to_int,
    wide_composite_key,
    wide_key,
)
from courtline.functions import sqltext as S
from courtline.sources.drops import drops_as_raw, read_drops

LOAD_DATE = "dwh_date"

# Box-score counters: staged column name <- source column name.
PLAYER_STAT_COUNTERS = [
    ("points", "points"),
    ("assists", "assists"),
    ("blocks", "blocks"),
    ("steals", "steals"),
    ("score_attempts", "fieldGoalsAttempted"),
    ("score_mades", "fieldGoalsMade"),
    ("three_points_attempts", "threePointersAttempted"),
    ("three_points_made", "threePointersMade"),
    ("free_throw_attempts", "freeThrowsAttempted"),
    ("free_throw_made", "freeThrowsMade"),
    ("defence_rebounds", "reboundsDefensive"),
    ("offense_rebounds", "reboundsOffensive"),
    ("fouls", "foulsPersonal"),
    ("turnovers", "turnovers"),
]

# Position flag columns and their labels, in label order.
POSITION_FLAGS = [("guard", "guard"), ("forward", "forward"), ("center", "center")]


def filter_load_date(df: DataFrame, load_date) -> DataFrame:
    """Keep one load date.  Comparing the bare column lets Spark prune partitions."""
    return df.where(F.col(LOAD_DATE) == F.lit(str(load_date)).cast("date"))


def stamp_load_date(df: DataFrame, load_date) -> DataFrame:
    """Add the load date as `dwh_date`, replacing any column of that name."""
    return df.withColumn(LOAD_DATE, F.lit(str(load_date)).cast("date"))


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pick columns (names match case-insensitively) and rename them, values untouched."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove duplicates over the whole projected row (not by key).

    Runs as a partial aggregation before the shuffle, so repeated rows collapse early.
    """
    return (df.select(*columns) if columns else df).distinct()


def stage_teams(raw: DataFrame) -> DataFrame:
    """Team dimension from team statistics: the distinct (natural key, key, name, city) rows.

    Values compare exactly, so a renamed team, or a case or blank variant, gives a team
    several rows under one key.
    """
    named = select_rename(
        raw.withColumn("_team_key", surrogate_key("teamId")),
        {"teamId": "team_number", "_team_key": "team_id", "teamName": "team_name",
         "teamCity": "team_city", LOAD_DATE: LOAD_DATE},
    )
    return distinct_rows(named)


def stage_games(raw: DataFrame) -> DataFrame:
    """Games: hashed game and team keys, game date, game type and attendance; one row per row."""
    return raw.select(
        surrogate_key("gameId").alias("game_id"),
        to_date("gameDate").alias("game_date"),
        surrogate_key("hometeamId").alias("home_team_id"),
        surrogate_key("awayteamId").alias("away_team_id"),
        F.col("gameType").alias("game_type"),
        to_int("attendance").alias("attendance"),
        F.col(LOAD_DATE),
    )


def _player_stat_columns() -> list:
    return [
        equals_flag("win", "1").alias("is_win"),
        to_double("numMinutes").alias("played_minutes"),
        *[to_int(src).alias(name) for name, src in PLAYER_STAT_COUNTERS],
        F.col(LOAD_DATE),
    ]


def stage_player_stats(raw: DataFrame) -> DataFrame:
    """Player-game fact: hashed keys, win flag, minutes and fourteen counters; one row per row."""
    return raw.select(
        composite_key("personId", "gameId").alias("id"),
        surrogate_key("personId").alias("player_id"),
        surrogate_key("gameId").alias("game_id"),
        *_player_stat_columns(),
    )


def stage_player_stats_wide_keys(raw: DataFrame) -> DataFrame:
    """As `stage_player_stats`, with 64-bit xxHash64 keys so distinct ids practically never collide."""
    return raw.select(
        wide_composite_key("personId", "gameId").alias("id"),
        wide_key("personId").alias("player_id"),
        wide_key("gameId").alias("game_id"),
        *_player_stat_columns(),
    )


def stage_players(raw: DataFrame) -> DataFrame:
    """Player dimension: key, names, birth date, unit conversions and position flags."""
    return raw.select(
        surrogate_key("personId").alias("player_id"),
        F.col("personId").alias("player_number"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        full_name("firstName", "lastName").alias("full_name"),
        to_date("birthdate").alias("birth_date"),
        F.col("country").alias("home_country"),
        to_double("height").alias("height_inches"),
        feet_inches("height").alias("height_foot_inches"),
        inches_to_cm("height").alias("height_cm"),
        to_double("bodyweight").alias("weight_pound"),
        pounds_to_kg("bodyweight").alias("weight_kg"),
        to_boolean("guard").alias("is_guard"),
        to_boolean("forward").alias("is_forward"),
        to_boolean("center").alias("is_center"),
        flags_to_labels({label: col for label, col in POSITION_FLAGS}).alias("playing_positions"),
        F.col(LOAD_DATE),
    )


@dataclass(frozen=True)
class TableSpec:
    """One table's path through the layers."""

    source: str  # source table name
    csv_name: str  # landed snapshot and raw table name
    staging_table: str
    prod_table: str
    key: str
    transform: Callable[[DataFrame], DataFrame]


# The four star-schema tables, in load order.
STAR_TABLES = [
    TableSpec("team_statistics", "TeamStatistics", "teams_stg", "prod_team", "team_id", stage_teams),
    TableSpec("games", "Games", "games_stg", "prod_game", "game_id", stage_games),
    TableSpec(
        "player_statistics", "PlayerStatistics", "games_number_stg", "prod_games_stat", "id",
        stage_player_stats,
    ),
    TableSpec("players", "Players", "players_stg", "prod_player", "player_id", stage_players),
]
SPECS = {s.source: s for s in STAR_TABLES}


# Every drop staged on its own landing day: the staging rows of all daily loads at once.

def stage_teams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team dimension rows of every drop, each staged on its landing day."""
    return stage_teams(drops_as_raw(read_drops(spark, data_dir, "team_statistics")))


def stage_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed game rows of every drop, each staged on its landing day."""
    return stage_games(drops_as_raw(read_drops(spark, data_dir, "games")))


def stage_player_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed player-game fact rows of every drop, each staged on its landing day."""
    return stage_player_stats(drops_as_raw(read_drops(spark, data_dir, "player_statistics")))


def stage_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed player dimension rows of every drop, each staged on its landing day."""
    return stage_players(drops_as_raw(read_drops(spark, data_dir, "players")))


def stage_player_stats_wide_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-game fact rows of every drop with 64-bit keys."""
    return stage_player_stats_wide_keys(drops_as_raw(read_drops(spark, data_dir, "player_statistics")))


# The same transforms stated in DuckDB SQL over the source tables, for checking.

STAGE_TEAMS_SQL = f"""
SELECT DISTINCT teamId AS team_number, {S.k('teamId')} AS team_id, teamName AS team_name,
       teamCity AS team_city, drop_date AS dwh_date
FROM team_statistics
"""

STAGE_GAMES_SQL = f"""
SELECT {S.k('gameId')} AS game_id, {S.dt('gameDate')} AS game_date,
       {S.k('hometeamId')} AS home_team_id, {S.k('awayteamId')} AS away_team_id,
       gameType AS game_type, {S.i('attendance')} AS attendance, drop_date AS dwh_date
FROM games
"""

_COUNTERS_SQL = ",\n       ".join(f"{S.i(src)} AS {name}" for name, src in PLAYER_STAT_COUNTERS)

STAGE_PLAYER_STATS_SQL = f"""
SELECT {S.k("personId || ':' || gameId")} AS id, {S.k('personId')} AS player_id,
       {S.k('gameId')} AS game_id, coalesce(win = '1', FALSE) AS is_win,
       {S.d('numMinutes')} AS played_minutes,
       {_COUNTERS_SQL},
       drop_date AS dwh_date
FROM player_statistics
"""

STAGE_PLAYERS_SQL = f"""
SELECT {S.k('personId')} AS player_id, personId AS player_number, firstName AS first_name,
       lastName AS last_name, firstName || ' ' || lastName AS full_name,
       {S.dt('birthdate')} AS birth_date, country AS home_country,
       {S.d('height')} AS height_inches,
       CAST(CAST(floor({S.d('height')} / 12) AS BIGINT) AS VARCHAR) || ',' ||
         CAST(CAST(trunc(fmod({S.d('height')}, 12)) AS INTEGER) AS VARCHAR) AS height_foot_inches,
       {S.round2(S.d('height') + ' * 2.54')} AS height_cm,
       {S.d('bodyweight')} AS weight_pound,
       {S.round2(S.d('bodyweight') + ' * 0.45359237')} AS weight_kg,
       {S.b('guard')} AS is_guard, {S.b('forward')} AS is_forward, {S.b('center')} AS is_center,
       concat_ws(',', CASE WHEN guard = 'True' THEN 'guard' END,
                      CASE WHEN forward = 'True' THEN 'forward' END,
                      CASE WHEN center = 'True' THEN 'center' END) AS playing_positions,
       drop_date AS dwh_date
FROM players
"""
