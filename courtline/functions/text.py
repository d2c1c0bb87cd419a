"""Derived text and unit conversions for the player dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.parse import narrow_to_int, to_double

CM_PER_INCH = 2.54
KG_PER_POUND = 0.45359237


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space; NULL if either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def feet_inches(height_inches: Column | str) -> Column:
    """Inches as `feet,inches` with fractions dropped: 81 gives `6,9`, 75.5 gives `6,3`."""
    h = to_double(height_inches)
    feet = narrow_to_int(F.floor(h / 12).cast("double"))
    inches = narrow_to_int(h % 12)
    return F.concat(feet.cast("string"), F.lit(","), inches.cast("string"))


def inches_to_cm(height_inches: Column | str) -> Column:
    """Inches times 2.54, rounded half up to 2 places.

    Spark rounds the shortest decimal text of the double, so 191.765 gives 191.77.
    """
    return F.round(to_double(height_inches) * F.lit(CM_PER_INCH), 2)


def pounds_to_kg(weight_pounds: Column | str) -> Column:
    """Pounds times 0.45359237, rounded half up to 2 places."""
    return F.round(to_double(weight_pounds) * F.lit(KG_PER_POUND), 2)


def flags_to_labels(flags: dict[str, Column | str]) -> Column:
    """Comma-joined labels, in the given order, of the flags whose text is exactly `True`.

    No match gives the empty text, never NULL.  Flags that parse as true but are spelled
    otherwise (`true`, `1`) get no label.
    """
    return F.concat_ws(
        ",", *[F.when(_col(c) == F.lit("True"), F.lit(label)) for label, c in flags.items()]
    )
