"""Landing, raw, staging and prod loads end to end on small invented drops."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from courtline.plans import loads
from courtline.plans.staging import SPECS
from courtline.sources.catalog import Warehouse, table_scan
from courtline.sources.drops import CSV_NAMES, SOURCE_COLUMNS
from courtline.sources.landing import csv_scan, landing_path

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def _table(spark, name, rows):
    cols = SOURCE_COLUMNS[name]
    schema = ", ".join(f"`{c}` string" for c in cols) + ", drop_date date"
    full = [tuple(r.get(c) for c in cols) + (r["drop_date"],) for r in rows]
    return spark.createDataFrame(full, schema)


def _player(pid, country, day, **kw):
    # Made-up player record for the test.
    row = {"personId": pid, "firstName": "Ada", "lastName": f"P{pid}", "birthdate": "1990-01-01",
           "country": country, "height": "78", "bodyweight": "200", "guard": "True", "forward": "False",
           "center": "False", "drop_date": day}
    row.update(kw)
    return row


def _tables(spark, players, teams=None):
    # Made-up teams, games and box-score lines for the test.
    teams = teams or [{"gameId": "1", "teamId": "10", "teamName": "Owls", "teamCity": "Oslo", "drop_date": D1},
                      {"gameId": "2", "teamId": "10", "teamName": "Owls", "teamCity": "Oslo", "drop_date": D2}]
    games = [{"gameId": "1", "gameDate": "2024-12-31 19:00:00", "hometeamId": "10", "awayteamId": "11",
              "gameType": "Regular Season", "attendance": "100.0", "drop_date": D1},
             {"gameId": "2", "gameDate": "2025-01-01", "hometeamId": "11", "awayteamId": "10",
              "gameType": "Regular Season", "attendance": "17,844", "drop_date": D2}]
    lines = [{"personId": "101", "gameId": "1", "win": "1", "numMinutes": "30.5", "points": "12.0", "drop_date": D1},
             {"personId": "101", "gameId": "2", "win": "0", "numMinutes": "34:12", "points": " 7 ", "drop_date": D2}]
    hist = [{"teamId": "10", "teamCity": "Oslo", "teamName": "Owls", "seasonFounded": "2000", "drop_date": D1}]
    return {
        "team_statistics": _table(spark, "team_statistics", teams),
        "games": _table(spark, "games", games),
        "player_statistics": _table(spark, "player_statistics", lines),
        "players": _table(spark, "players", players),
        "team_histories": _table(spark, "team_histories", hist),
    }


def _run_days(spark, tables, root, days):
    wh = Warehouse.fresh(root)
    landing = os.path.join(root, "landing")
    reports = []
    for d in days:
        loads.land_day(spark, tables, landing, d.isoformat())
        reports.append(loads.daily_load(spark, wh, landing, d.isoformat()))
    return wh, landing, reports


def test_two_day_players(spark, scratch_dir):
    players = [_player("101", "USA", D1), _player("102", "Spain", D1), _player("104", "Peru", D1),
               _player("101", "Canada", D2), _player("103", "Mali", D2), _player("104", "", D2)]
    wh, _, reports = _run_days(spark, _tables(spark, players), scratch_dir, [D1, D2])
    assert all(r.ok for r in reports)
    prod = {r.player_number: (r.home_country, r.dwh_date) for r in table_scan(spark, wh.prod, "prod_player").collect()}
    assert prod == {"101": ("Canada", D2), "102": ("Spain", D1), "103": ("Mali", D2), "104": (None, D2)}
    # raw and staging keep only the last day
    assert {r[0] for r in table_scan(spark, wh.raw, "Players").select("dwh_date").distinct().collect()} == {D2}
    assert {r[0] for r in table_scan(spark, wh.staging, "players_stg").select("dwh_date").distinct().collect()} == {D2}
    counts = {(r.layer, r.table_name): r.rows for r in reports[-1].counts.collect()}
    assert counts[("prod", "prod_player")] == 4 and counts[("raw", "Players")] == 3


def test_every_key_back_moves_all_rows_to_day_two(spark, scratch_dir):
    players = [_player("101", "USA", D1), _player("102", "Spain", D1),
               _player("101", "Canada", D2), _player("102", "Chile", D2)]
    wh, _, _ = _run_days(spark, _tables(spark, players), scratch_dir, [D1, D2])
    dates = {r[0] for r in table_scan(spark, wh.prod, "prod_player").select("dwh_date").distinct().collect()}
    assert dates == {D2}


def test_team_with_two_cities_fails_on_day_two_only(spark, scratch_dir):
    teams = [{"gameId": g, "teamId": "10", "teamName": "Owls", "teamCity": c, "drop_date": d}
             for d, g in [(D1, "1"), (D2, "2")] for c in ["Oslo", "Bergen"]]
    players = [_player("101", "USA", D1), _player("101", "Canada", D2)]
    wh, _, reports = _run_days(spark, _tables(spark, players, teams), scratch_dir, [D1, D2])
    assert reports[0].ok
    assert list(reports[1].failures) == ["prod_team"]
    team_rows = table_scan(spark, wh.prod, "prod_team").collect()
    assert sorted(r.team_city for r in team_rows) == ["Bergen", "Oslo"] and {r.dwh_date for r in team_rows} == {D1}
    # the other prod tables still took day two
    assert {r.home_country for r in table_scan(spark, wh.prod, "prod_player").collect()} == {"Canada"}


def test_malformed_date_and_missing_snapshot_are_refused(spark, scratch_dir):
    wh = Warehouse.fresh(scratch_dir)
    with pytest.raises(ValueError):
        loads.load_raw(spark, wh, scratch_dir, "2025/01/01", "Players")
    with pytest.raises(FileNotFoundError):
        loads.load_raw(spark, wh, scratch_dir, "2025-01-01", "Players")
    with pytest.raises(FileNotFoundError):
        loads.daily_load(spark, wh, scratch_dir, "2025-01-01")


def test_landing_round_trip_keeps_values(spark, scratch_dir):
    # Made-up values with blanks, quotes, commas, line breaks and accents.
    rows = [{"personId": " 7 ", "firstName": 'a "quoted", name', "lastName": "two\nlines", "country": "Åland",
             "height": "", "drop_date": D1},
            {"personId": "8", "firstName": None, "drop_date": D1}]
    df = _table(spark, "players", rows)
    path, _ = loads.land_drop(df, scratch_dir, D1.isoformat(), "players")
    assert path == landing_path(scratch_dir, D1.isoformat(), "Players")
    back = sorted(tuple(r) for r in csv_scan(spark, path).collect())
    expected = sorted(tuple(None if v == "" else v for v in r[:-1]) for r in df.collect())
    assert back == expected
    empty = loads.land_drop(df, scratch_dir, D2.isoformat(), "players")[0]
    reread = csv_scan(spark, empty)
    assert reread.count() == 0 and reread.columns == SOURCE_COLUMNS["players"]


def test_restart_reattaches_and_upserts(spark, scratch_dir):
    players = [_player("101", "USA", D1), _player("102", "Spain", D1), _player("101", "Canada", D2)]
    tables = _tables(spark, players)
    wh, landing, _ = _run_days(spark, tables, scratch_dir, [D1])
    spark.sql(f"DROP TABLE `{wh.prod}`.`prod_player`")
    assert not spark.catalog.tableExists(f"`{wh.prod}`.`prod_player`")
    loads.land_day(spark, tables, landing, D2.isoformat())
    loads.daily_load(spark.newSession(), wh, landing, D2.isoformat())
    prod = {r.player_number: r.home_country for r in table_scan(spark, wh.prod, "prod_player").collect()}
    assert prod == {"101": "Canada", "102": "Spain"}


def test_backfill_equals_day_by_day(spark, scratch_dir):
    days = [D1, D2, dt.date(2025, 1, 3)]
    players = [_player("101", "USA", days[0]), _player("101", "USA", days[0]), _player("102", "Spain", days[0]),
               _player("101", "Canada", days[1]), _player("103", "Mali", days[1]), _player("103", "Mali", days[1]),
               _player("103", "Chad", days[2]), _player("102", "Peru", days[2]), _player("102", "Peru", days[2])]
    teams = [{"gameId": "1", "teamId": "10", "teamName": n, "teamCity": "Oslo", "drop_date": d}
             for d, n in [(days[0], "Owls"), (days[1], "Owls"), (days[1], "OWLS"), (days[2], "Owls")]]
    tables = _tables(spark, players, teams)
    wh1, _, _ = _run_days(spark, tables, os.path.join(scratch_dir, "a"), days)
    wh2 = Warehouse.fresh(os.path.join(scratch_dir, "b"))
    loads.backfill(spark, wh2, os.path.join(scratch_dir, "b", "landing"), tables)
    for spec in SPECS.values():
        a = sorted(tuple(r) for r in table_scan(spark, wh1.prod, spec.prod_table).collect())
        b = sorted(tuple(r) for r in table_scan(spark, wh2.prod, spec.prod_table).collect())
        assert a == b, spec.prod_table
