"""Current versions of re-sent records.

Drops re-send rows: exact copies within a drop, and later re-sends that may carry
corrections.  The current version of a record is taken from its latest drop; within that
drop the greatest row wins, comparing columns in table order as binary text with NULL
lowest.  Each is one hash-partitioned aggregation of a struct, and a record's versions are
never held in memory together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.parse import season_of, to_date
from courtline.session import never_broadcast, run_dir, save_and_read
from courtline.sources.drops import DROP_DATE

# The placeholder person id of unidentified players.
UNKNOWN_PERSON = "0"
#: So many keys are sent to every task instead of moving the rows to them.
FEW_KEYS = 100_000


def _value_columns(df: DataFrame, keys: list[str]) -> list[str]:
    return [c for c in df.columns if c not in keys and c != DROP_DATE]


# In a joined text the two lowest characters stand for NULL and for the end of a value.  A value that
# holds one of the three lowest itself has it written as two characters, which sort in its place.
_NULL, _END, _ESCAPE = "\x00", "\x01", "\x02"
_ESCAPED = {_ESCAPE: _ESCAPE + "\x05", _END: _ESCAPE + "\x04", _NULL: _ESCAPE + "\x03"}


def join_texts(columns: list[str]) -> F.Column:
    """One text that sorts as the columns do from left to right, NULL lowest; `split_texts` takes it apart."""
    def escape(value: F.Column) -> F.Column:
        for plain, escaped in _ESCAPED.items():
            value = F.replace(value, F.lit(plain), F.lit(escaped))
        return value

    together = F.concat_ws("", *columns)
    rare = F.contains(together, F.lit(_NULL)) | F.contains(together, F.lit(_END)) | F.contains(together, F.lit(_ESCAPE))
    return F.when(rare, F.array_join(F.transform(F.array(*columns, F.lit("")), escape), _END, _NULL)).otherwise(
        F.concat_ws(_END, *[F.coalesce(c, F.lit(_NULL)) for c in columns], F.lit(""))
    )


def split_texts(df: DataFrame, joined: str, columns: list[str]) -> DataFrame:
    """The rows with the columns that `join_texts` joined in place of the joined text."""
    def restore(value: F.Column) -> F.Column:
        for plain, escaped in reversed(_ESCAPED.items()):
            value = F.replace(value, F.lit(escaped), F.lit(plain))
        return value

    rest = [c for c in df.columns if c != joined]
    parts = df.select(*rest, joined, F.split(joined, _END, -1).alias("_parts"))
    rare = F.contains(joined, F.lit(_ESCAPE))
    texts = parts.select(*rest, "_parts", F.when(rare, F.transform("_parts", restore)).otherwise(F.col("_parts")).alias("_texts"))
    return texts.select(*rest, *[F.when(F.col("_parts")[i] != _NULL, F.col("_texts")[i]).alias(c) for i, c in enumerate(columns)])


def latest_greatest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the greatest row of the key's latest drop (all columns kept, same order).

    The maximum of `(drop_date, col1, col2, ...)` is the latest drop's greatest row.  The columns,
    all text, travel as one text of the same order, which takes a third of the memory that a
    column each would.  Rows are brought together by key before they are aggregated: re-sends
    arrive days apart, so aggregating each part of the table first would sort it all, mostly on
    disk, and drop few rows.
    """
    values = _value_columns(df, keys)
    versions = df.select(*keys, F.col(DROP_DATE).alias("_day"), join_texts(values).alias("_row"))
    best = versions.repartition(*keys).groupBy(*keys).agg(F.max(F.struct(F.col("_day").alias("day"), F.col("_row").alias("row"))).alias("_v"))
    day = [] if DROP_DATE in keys else [F.col("_v.day").alias(DROP_DATE)]
    return split_texts(best.select(*keys, *day, F.col("_v.row").alias("_row")), "_row", values).select(*df.columns)


def latest_values(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, some columns of the row that `latest_greatest` finds, with the drop date.

    Only these columns are brought together by key.  Whole rows are compared just for keys whose
    latest drop holds rows that differ in them, which the first step tells, so it runs at once
    and its result is kept in the shared folder.
    """
    versions = df.select(*keys, F.unix_date(DROP_DATE).alias("_day"), join_texts(columns).alias("_row"))
    ends = versions.repartition(*keys).groupBy(*keys).agg(
        F.max(F.struct("_day", "_row")).alias("_v"), F.min(F.struct((-F.col("_day")).alias("_day"), "_row")).alias("_least")
    )
    agree = F.col("_v._row").eqNullSafe(F.col("_least._row")) & F.col("_v._day").eqNullSafe(-F.col("_least._day"))
    found = ends.select(*keys, F.date_from_unix_date("_v._day").alias(DROP_DATE), agree.alias("_agree"), F.col("_v._row").alias("_row"))
    found = save_and_read(split_texts(found, "_row", columns), run_dir(df.sparkSession, "current"))
    wanted = [*keys, *columns, DROP_DATE]
    unclear = found.where(~F.col("_agree")).select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)])
    n = unclear.count()
    if n == 0:
        return found.select(*wanted)
    same_key = [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(keys)]
    whole = df.join(F.broadcast(unclear) if n <= FEW_KEYS else never_broadcast(unclear), same_key, "left_semi")
    return found.where("_agree").select(*wanted).unionByName(latest_greatest(whole, keys).select(*wanted))


def single_latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the one distinct row of its latest drop; keys whose latest drop holds two or
    more distinct rows are left out.

    The least row of the latest drop is the minimum of `(-day, cols...)` and the greatest is
    the maximum of `(day, cols...)`; they agree exactly when the latest drop has a single
    distinct row.  One aggregation, no window.
    """
    values = _value_columns(df, keys)
    day = F.datediff(F.col(DROP_DATE), F.lit("1970-01-01").cast("date"))
    agg = df.groupBy(*keys).agg(
        F.max(F.struct(day.alias("_d"), *[F.col(c) for c in values])).alias("_hi"),
        F.min(F.struct((-day).alias("_d"), *[F.col(c) for c in values])).alias("_lo"),
        F.max(F.col(DROP_DATE)).alias(DROP_DATE),
    )
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_hi.{c}").eqNullSafe(F.col(f"_lo.{c}"))
    return agg.where(same).select(
        *[F.col(k) for k in keys], *[F.col(f"_hi.{c}").alias(c) for c in values], F.col(DROP_DATE)
    ).select(*df.columns)


def current_lines(player_statistics: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current box-score line of every identified player in every game.

    One row per (personId, gameId) with personId not the placeholder `0`: the greatest row
    of the pair's latest drop.  Ids compare as exact text.  With `columns`, only these are
    returned besides the ids and the drop date, which moves far less data.
    """
    identified = player_statistics.where(F.col("personId") != F.lit(UNKNOWN_PERSON))
    keys = ["personId", "gameId"]
    return latest_greatest(identified, keys) if columns is None else latest_values(identified, keys, columns)


def current_games(games: DataFrame) -> DataFrame:
    """The current record of every game: the single distinct row of its latest drop.

    Games whose latest drop sends two different rows are ambiguous and left out.
    """
    return single_latest(games, ["gameId"])


def latest_players(players: DataFrame) -> DataFrame:
    """Per personId, the greatest row of its latest players drop."""
    return latest_greatest(players, ["personId"])


def with_season(df: DataFrame, date_text_col: str = "gameDate") -> DataFrame:
    """Add `game_date` (parsed leading ISO date) and `season` (July to June) columns."""
    return df.withColumn("game_date", to_date(date_text_col)).withColumn(
        "season", season_of("game_date")
    )
