"""The five source tables of box-score drops, as columnar tables of text.

Each source row carries `drop_date`, the landing day of the drop it arrived in.  Every
other column is nullable text, exactly as a header CSV read without type inference gives
it.  The CSV names are the file names of the dated landing snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Source table name -> CSV snapshot name in the landing folder.
CSV_NAMES = {
    "team_statistics": "TeamStatistics",
    "games": "Games",
    "player_statistics": "PlayerStatistics",
    "players": "Players",
    "team_histories": "TeamHistories",
}

# Columns of each source table, in their order, drop_date aside.
SOURCE_COLUMNS = {
    "player_statistics": [
        "personId", "gameId", "firstName", "lastName", "gameDate", "playerteamCity",
        "playerteamName", "opponentteamCity", "opponentteamName", "gameType", "home", "win",
        "numMinutes", "points", "assists", "blocks", "steals", "fieldGoalsAttempted",
        "fieldGoalsMade", "fieldGoalsPercentage", "threePointersAttempted",
        "threePointersMade", "threePointersPercentage", "freeThrowsAttempted",
        "freeThrowsMade", "freeThrowsPercentage", "reboundsDefensive", "reboundsOffensive",
        "reboundsTotal", "foulsPersonal", "turnovers", "plusMinusPoints",
    ],
    "team_statistics": [
        "gameId", "gameDate", "teamCity", "teamName", "teamId", "opponentTeamCity",
        "opponentTeamName", "opponentTeamId", "home", "win", "teamScore", "opponentScore",
        "assists", "blocks", "steals", "fieldGoalsAttempted", "fieldGoalsMade",
        "threePointersAttempted", "threePointersMade", "freeThrowsAttempted",
        "freeThrowsMade", "reboundsDefensive", "reboundsOffensive", "foulsPersonal",
        "turnovers",
    ],
    "games": [
        "gameId", "gameDate", "hometeamCity", "hometeamName", "hometeamId", "awayteamCity",
        "awayteamName", "awayteamId", "homeScore", "awayScore", "winner", "gameType",
        "attendance", "arenaId", "gameLabel",
    ],
    "players": [
        "personId", "firstName", "lastName", "birthdate", "lastAttended", "country",
        "height", "bodyweight", "guard", "forward", "center", "draftYear",
    ],
    "team_histories": [
        "teamId", "teamCity", "teamName", "teamAbbrev", "seasonFounded", "seasonActiveTill",
        "league",
    ],
}

DROP_DATE = "drop_date"


def read_drops(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """All drops of one source table, read from `<data_dir>/<table>.parquet`."""
    if table not in CSV_NAMES:
        raise ValueError(f"unknown source table {table!r}; expected one of {sorted(CSV_NAMES)}")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def drops_as_raw(drops: DataFrame) -> DataFrame:
    """Drops shaped as raw-layer rows: the drop's landing day becomes the load date.

    Loading each drop on its own landing day puts exactly these rows in the raw layer,
    so this is the raw input of every daily load at once.
    """
    return drops.withColumnRenamed(DROP_DATE, "dwh_date")


def drop_dates(drops: DataFrame) -> DataFrame:
    """The distinct drop dates of a table, one row each (bounded by the calendar)."""
    return drops.select(F.col(DROP_DATE)).distinct()
