"""The upsert contract, and the one-pass replay against a day-by-day replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest

SCHEMA = "k int, v string, dwh_date date"
D0, D1 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_every_conflicting_key_is_reported(spark, scratch_dir):
    from courtline.plans import loads
    from courtline.plans.staging import SPECS
    from courtline.sources.catalog import Warehouse

    spec, wh = SPECS["team_statistics"], Warehouse.fresh(scratch_dir)
    keys = spark.range(1500).selectExpr("cast(id as int) id").collect()
    schema = f"{spec.key} int, name string, dwh_date date"
    rows = [(r.id, "first", D0) for r in keys] + [(r.id, name, D1) for r in keys for name in ("a", "b")]
    result = loads.replay_prod(spark, wh, spark.createDataFrame(rows, schema), spec)
    assert result.failed_dates == [D1]
    reported = spark.table(loads.conflict_table(wh, spec)).select(spec.key, "source_rows").collect()
    assert sorted(map(tuple, reported)) == [(r.id, 2) for r in keys]


def _simulate(days: list[list[tuple]]) -> tuple[list[tuple], list[int]]:
    """Day-by-day upsert semantics in plain Python, the brute-force statement."""
    target: list[tuple] = []
    failed = []
    for i, rows in enumerate(days):
        keys_in_target = {r[0] for r in target if r[0] is not None}
        counts: dict = {}
        for r in rows:
            if r[0] is not None:
                counts[r[0]] = counts.get(r[0], 0) + 1
        if any(c >= 2 and k in keys_in_target for k, c in counts.items()):
            failed.append(i)
            continue
        by_key = {r[0]: r for r in rows if r[0] is not None}
        new_target = [by_key.get(r[0], r) if r[0] is not None else r for r in target]
        new_target += [r for r in rows if r[0] is None or r[0] not in keys_in_target]
        target = new_target
    return target, failed
