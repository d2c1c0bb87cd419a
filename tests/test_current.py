"""The current version of re-sent records."""

import datetime as dt
import itertools

from courtline.operators.current import join_texts, latest_greatest, latest_values, split_texts


def test_joined_texts_sort_and_split_as_their_columns(spark):
    # Made up for the test: control characters, empty and missing values in every combination.
    values = [None, "", "\x00", "\x01", "\x02", "\x00\x00", "\x02\x03", "\x01\x02a", "a", "a\x00", "a\x01b", "ab", "é"]
    df = spark.createDataFrame(list(itertools.product(values, values)), "a string, b string")
    joined = df.select("a", "b", join_texts(["a", "b"]).alias("joined"), join_texts(["a", "b"]).alias("again"))
    rows = split_texts(joined, "again", ["a_again", "b_again"]).collect()
    assert all((r.a_again, r.b_again) == (r.a, r.b) for r in rows)
    by_columns = sorted(rows, key=lambda r: [(v is not None, (v or "").encode()) for v in (r.a, r.b)])
    assert [r.joined for r in by_columns] == sorted((r.joined for r in rows), key=str.encode)


def test_the_greatest_row_of_the_latest_drop_wins(spark):
    day, later = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [("p", "z", "9", day), ("p", None, "9", later), ("p", "", "1", later), ("p", "", "2", later), ("q", None, None, day)]
    df = spark.createDataFrame(rows, "personId string, name string, points string, drop_date date")
    latest = latest_greatest(df, ["personId"])
    assert sorted(map(tuple, latest.collect())) == [("p", "", "2", later), ("q", None, None, day)]
    by_drop = latest_greatest(df, ["personId", "drop_date"])
    assert sorted(map(tuple, by_drop.collect())) == [("p", "", "2", later), ("p", "z", "9", day), ("q", None, None, day)]


def test_columns_travel_as_one_text(spark, capsys):
    df = spark.createDataFrame([("p", "a", "1", dt.date(2024, 1, 1))], "personId string, name string, points string, drop_date date")
    latest_greatest(df, ["personId"]).explain()
    largest = [line for line in capsys.readouterr().out.splitlines() if "partial_max" in line]
    assert largest and all("struct(day" in line and "name, name" not in line for line in largest)


def test_rows_are_brought_together_before_they_are_sorted(spark, capsys):
    df = spark.createDataFrame([("p", "a", "1", dt.date(2024, 1, 1))], "personId string, name string, points string, drop_date date")
    latest_greatest(df, ["personId"]).explain()
    plan = capsys.readouterr().out
    # A plan is printed from its last step to its first.
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]


def test_some_columns_are_those_of_the_greatest_whole_row(spark):
    day, later = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [
        ("p", "b", "1", "7", day), ("p", "a", "9", "7", later), ("p", "b", "1", "7", later),  # the name decides
        ("q", "a", "1", "7", day), ("q", "b", "1", "8", day),  # equal in the wanted column
        ("r", "z", "5", "7", day), ("r", "a", None, "7", later), ("r", "a", None, "7", later),
        (None, "a", "2", "7", day), (None, "b", "1", "7", day),
    ]
    df = spark.createDataFrame(rows, "personId string, name string, points string, fouls string, drop_date date")
    whole = latest_greatest(df, ["personId"])
    for columns in (["points"], ["name"], ["fouls", "points"]):
        want = whole.select("personId", *columns, "drop_date").collect()
        assert set(latest_values(df, ["personId"], columns).collect()) == set(want) and len(want) == 4


def test_only_wanted_columns_are_kept_on_disk(spark):
    df = spark.createDataFrame([("p", "a", "1", dt.date(2024, 1, 1))], "personId string, name string, points string, drop_date date")
    found = latest_values(df, ["personId"], ["points"])
    stored = spark.read.parquet(*found.inputFiles())
    assert found.columns == ["personId", "points", "drop_date"] and "name" not in stored.columns
