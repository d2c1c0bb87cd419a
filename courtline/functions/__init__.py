"""Column expressions: hashed keys, lenient parsing, unit conversions and labels.

Every function maps Columns to a Column and stays inside Spark's native expression
engine, so whole-stage code generation covers it and no Python runs per row.
"""

from courtline.functions.keys import composite_key, surrogate_key, wide_composite_key, wide_key
from courtline.functions.parse import (
    equals_flag,
    season_of,
    to_boolean,
    to_date,
    to_double,
    to_int,
)
from courtline.functions.text import (
    feet_inches,
    flags_to_labels,
    full_name,
    inches_to_cm,
    pounds_to_kg,
)

__all__ = [
    "composite_key",
    "equals_flag",
    "feet_inches",
    "flags_to_labels",
    "full_name",
    "inches_to_cm",
    "pounds_to_kg",
    "season_of",
    "surrogate_key",
    "to_boolean",
    "to_date",
    "to_double",
    "to_int",
    "wide_composite_key",
    "wide_key",
]
