"""Snapshots whose headers differ, loaded into one raw table."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from courtline.plans.snapshot_history import load_snapshot_history
from courtline.sources.catalog import Warehouse, table_scan


def land(root, day, text, part="part-0.csv"):
    folder = f"{root}/landing/{day}/Lines.csv"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{part}", "w") as file:
        file.write(text)


def test_columns_are_matched_by_name(spark, scratch_dir):
    land(scratch_dir, "20240101", 'ID,Points\n1,"a\nb"\n2,\n')
    land(scratch_dir, "20240102", 'points,"Note, long",id\n7,x,3\n')
    land(scratch_dir, "20240102", 'points,"Note, long",id\n8,y,4\n', "part-1.csv")
    land(scratch_dir, "20240103", "id\n")
    land(scratch_dir, "20240104", "id\n5\n5\n")
    wh = Warehouse.fresh(scratch_dir)
    loaded = load_snapshot_history(spark, wh, f"{scratch_dir}/landing", "Lines", ["id"])
    assert loaded.columns == ["id", "Points", "Note, long", "dwh_date"]
    first, second, last = (dt.date(2024, 1, d) for d in (1, 2, 4))
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted([
        ("1", "a\nb", None, first), ("2", None, None, first), ("3", "7", "x", second), ("4", "8", "y", second),
        ("5", None, None, last), ("5", None, None, last),
    ], key=str)
    changes = {(r.dwh_date.day, r.column_name, r.change) for r in table_scan(spark, wh.raw, "Lines_columns").collect()}
    assert changes == {
        (1, "id", "added"), (1, "points", "added"), (2, "note, long", "added"), (3, "points", "dropped"), (3, "note, long", "dropped"),
    }


@pytest.mark.parametrize("other", ["id,ID\n1,2\n", "id,points\n1,2\n"])
def test_ambiguous_headers_are_refused(spark, scratch_dir, other):
    land(scratch_dir, "20240101", "id\n1\n")
    land(scratch_dir, "20240101", other, "part-1.csv")
    with pytest.raises(ValueError):
        load_snapshot_history(spark, Warehouse.fresh(scratch_dir), f"{scratch_dir}/landing", "Lines")
