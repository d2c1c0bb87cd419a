"""Lenient parsing of text columns.

Source drops are all text and partly dirty.  These parsers never raise, whatever the
session's ANSI setting: unreadable text becomes NULL.  They reproduce the non-ANSI cast
rules the load was designed around, written with `try_cast` plus explicit handling of the
cases where `try_cast` and the legacy cast differ (NaN, overflow, `12.0` as an integer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
INT_MIN = -2147483648

# Leading ISO date, year-month-day or year-month, followed by nothing, a space or a T.
DATE_PREFIX_PATTERN = r"^([0-9]{4}-[0-9]{2}(-[0-9]{2})?)([ T][\s\S]*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """Text as a double: surrounding blanks ignored, junk such as `12:30` or `1,000` is NULL.

    `NaN` and `Infinity` read as those double values.
    """
    return _col(c).cast("string").try_cast("double")


def to_int(c: Column | str) -> Column:
    """Text read as a double, then truncated toward zero to an int.

    `12.0` and `12.9` give 12, `-12.9` gives -12, NaN gives 0 and values beyond the int
    range clamp to its bounds, as the non-ANSI cast does.  Junk is NULL.
    """
    return narrow_to_int(to_double(c))


def narrow_to_int(v: Column) -> Column:
    """A double truncated toward zero to an int; NaN gives 0 and overflow clamps."""
    return (
        F.when(F.isnan(v), F.lit(0))
        .when(v >= F.lit(float(INT_MAX)), F.lit(INT_MAX))
        .when(v <= F.lit(float(INT_MIN)), F.lit(INT_MIN))
        .otherwise(v.cast("int"))
    )


def to_date(c: Column | str) -> Column:
    """The date of the text's leading `yyyy-MM-dd` (or `yyyy-MM`, giving day 1).

    The date must be followed by nothing, a space or a `T`; the time and any zone after it
    are ignored, so there is no zone shift.  Other text and impossible dates give NULL.
    """
    text = _col(c).cast("string")
    head = F.regexp_extract(text, DATE_PREFIX_PATTERN, 1)
    return F.when(head != F.lit(""), head.try_cast("date"))


def to_boolean(c: Column | str) -> Column:
    """Trimmed text in any case: t/true/y/yes/1 are true, f/false/n/no/0 false, else NULL."""
    return _col(c).cast("string").try_cast("boolean")


def equals_flag(c: Column | str, literal: str = "1") -> Column:
    """True only for exactly the given text; anything else, NULL included, is false."""
    return _col(c).eqNullSafe(F.lit(literal))


def season_of(date_col: Column | str) -> Column:
    """Season year s of a date: it runs from July 1 of s to June 30 of s + 1."""
    d = _col(date_col)
    return (F.year(d) - F.when(F.month(d) < 7, 1).otherwise(0)).cast("int")
