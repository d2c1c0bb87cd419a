"""Tables with a row per key never pass through the driver, however small their files look."""

import datetime as dt
from courtline.plans.warehouse_jobs import key_health

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def stored(spark, rows: list, schema: str, folder: str):
    """A table read from files, whose size Spark guesses."""
    spark.createDataFrame(rows, schema).write.parquet(folder)
    return spark.read.parquet(folder)


def joins(df, capsys) -> set[str]:
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    return {join for join in ("BroadcastHashJoin", "SortMergeJoin") if join in plan}


def test_key_health_merges_on_the_key(spark, capsys, scratch_dir):
    prod = stored(spark, [(1, DAYS[0]), (1, DAYS[0]), (2, DAYS[1])], "id int, dwh_date date", f"{scratch_dir}/prod")
    health = key_health(prod, "id", "prod")
    assert joins(health, capsys) == {"SortMergeJoin"}
    assert sorted(map(tuple, health.collect())) == [("prod", DAYS[0], 2, 1, 2), ("prod", DAYS[1], 1, 1, 0)]
