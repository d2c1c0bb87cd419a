"""Column functions on edge cases, with the session's ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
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
)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


CASES = [
    (surrogate_key, ["10", "10.0", "101", "9001", "101:9001", "14531", "282813", None],
     [1573909955, 1175869662, -98045189, 1529919240, 2022171141, -1982148036, -1982148036, 42]),
    (to_double, [" 7 ", "1e2", "12:30", "1,000", None], [7.0, 100.0, None, None, None]),
    (to_int, ["12.0", "12.9", "-12.9", "x", None, "NaN", "3e10", "-Infinity", " 7 "],
     [12, 12, -12, None, None, 0, 2147483647, -2147483648, 7]),
    (to_date, ["2024-03-05 19:30:00", "2024-03-05T23:30:00-05:00", "2024-03", "03/05/2024", "2024-02-30", None],
     [dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 1), None, None, None]),
    (to_boolean, ["True", "true", "yes", "1", " TRUE ", "False", "n", "0", "1.0", None],
     [True, True, True, True, True, False, False, False, None, None]),
    (lambda c: equals_flag(c, "1"), ["1", "0", "1.0", "True", None], [True, False, False, False, False]),
    (feet_inches, ["81.0", "72", "75.5", "x", None], ["6,9", "6,0", "6,3", None, None]),
    (inches_to_cm, ["81.0", "72", "75.5"], [205.74, 182.88, 191.77]),
    (pounds_to_kg, ["250", "185", "200"], [113.4, 83.91, 90.72]),
]


@pytest.mark.parametrize("fn,values,expected", CASES)
def test_scalar_edge_cases(ansi, fn, values, expected):
    assert _apply(ansi, fn, values) == expected


def test_two_argument_functions(ansi):
    df = ansi.createDataFrame(
        [("101", "9001", "Ada", "Stone", "True", "True", "False"),
         (None, "9001", "Ada", None, "False", None, "True"),
         ("101", None, None, "Stone", "true", "1", None)],
        "a string, b string, f string, l string, g string, w string, c string",
    )
    rows = df.select(
        composite_key("a", "b"), full_name("f", "l"),
        flags_to_labels({"guard": "g", "forward": "w", "center": "c"}),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (2022171141, "Ada Stone", "guard,forward"), (42, None, "center"), (42, None, ""),
    ]
