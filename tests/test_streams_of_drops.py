"""Streams over feeds of drops: matching lines with games, and missing snapshots."""

from __future__ import annotations

import datetime as dt

import pytest

from courtline.sources.drops import CSV_NAMES, SOURCE_COLUMNS
from courtline.streaming import deliveries
from tests.conftest import assert_same_rows, duck_frame


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def deliver(spark, root, table, name, rows):
    """Add made-up rows, given as ({column: text}, day), to a feed."""
    columns = SOURCE_COLUMNS[table]
    schema = ", ".join(f"`{c}` string" for c in columns) + ", drop_date date"
    spark.createDataFrame([(*[values.get(c) for c in columns], d) for values, d in rows], schema).write.parquet(f"{root}/{table}/{name}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missing_snapshots_equal_the_calendar(spark, sf0001, odd, folder):
    data_dir = odd if folder == "odd" else sf0001
    assert_same_rows(deliveries.streaming_missing_snapshots_job(spark, data_dir), duck_frame(data_dir, deliveries.STREAMING_MISSING_SNAPSHOTS_SQL))
