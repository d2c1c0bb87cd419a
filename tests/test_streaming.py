"""Streaming loads against the batch queries they must end up equal to."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException

from courtline.plans import player_stats as ps
from courtline.plans import warehouse_jobs as wj
from courtline.sources.drops import SOURCE_COLUMNS, read_drops
from courtline.sources.landing import landing_write, path_exists
from courtline.streaming import incremental, lines, monitor
from tests.conftest import _rows, assert_same_rows, duck, duck_frame


def _same(a, b):
    assert _rows(map(tuple, a.collect())) == _rows(map(tuple, b.collect()))


def test_incremental_load_equals_batch_upserts(spark, sf0001):
    _same(incremental.incremental_load_job(spark, sf0001, runs=3), wj.prod_upsert_player_stats_job(spark, sf0001))


def test_latest_lines_equal_current_box_scores(spark, sf0001):
    got = lines.streaming_latest_lines_job(spark, sf0001, runs=3)
    want = ps.current_box_scores_job(spark, sf0001).select("personId", "gameId", "drop_date", "points", "minutes")
    _same(got, want)


def test_season_totals_equal_totals_over_lines(spark, sf0001):
    got = lines.streaming_season_totals_job(spark, sf0001, runs=3)
    assert_same_rows(got, duck_frame(sf0001, lines.STREAMING_SEASON_TOTALS_SQL))


def test_latest_lines_match_sql(spark, odd):
    got = lines.streaming_latest_lines_job(spark, odd, runs=2)
    assert_same_rows(got, duck_frame(odd, lines.STREAMING_LATEST_LINES_SQL))


def test_drop_monitor_equals_batch_counts(spark, sf0001):
    got = monitor.streaming_drop_monitor_job(spark, sf0001, runs=3)
    assert_same_rows(got, duck_frame(sf0001, monitor.STREAMING_DROP_MONITOR_SQL))


def test_windowed_counts_cover_every_week(spark, sf0001):
    from courtline.functions import sqltext as S

    got = {r.window_start: r.lines for r in monitor.streaming_windowed_game_counts_job(spark, sf0001, runs=3).collect()}
    batch = dict(duck(sf0001).execute(f"""
        SELECT DATE '1970-01-01' + CAST(7 * floor(({S.dt('gameDate')} - DATE '1970-01-01') / 7) AS INTEGER) AS w, count(*)
        FROM player_statistics WHERE {S.dt('gameDate')} IS NOT NULL GROUP BY w""").fetchall())
    assert set(got) == set(batch)
    # Only lines landed after their week had passed the watermark may be missing.
    assert all(0 < v <= batch[w] for w, v in got.items())
    assert sum(got.values()) > 0.9 * sum(batch.values())


class Stopped(Exception):
    pass


def _run_with_stops(run, steps):
    """Run a stream, stopping it once after every named step and restarting it."""
    for step in steps:
        def stop(at, batch_id, step=step):
            if at == step:
                raise Stopped(step)

        try:
            run(stop)
        except StreamingQueryException:
            continue
    run(lambda step, batch_id: None)


def _few_drops(spark, data_dir, days):
    drops = read_drops(spark, data_dir, "player_statistics")
    dates = [r[0] for r in drops.select("drop_date").distinct().orderBy("drop_date").limit(days).collect()]
    return drops.where(drops.drop_date.isin(dates))


def test_line_versions_are_kept_in_tables_not_in_memory(spark, scratch_dir):
    def land(day, points):
        values = {"personId": "7", "gameId": "1", "gameDate": "2024-01-01", "numMinutes": "30", "points": points}
        schema = ", ".join(f"{c} string" for c in SOURCE_COLUMNS["player_statistics"])
        row = tuple(values.get(c) for c in SOURCE_COLUMNS["player_statistics"])
        landing_write(spark.createDataFrame([row], schema), f"{scratch_dir}/landing", day, "PlayerStatistics")
        return lines.run_line_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/state")

    # An older day that arrives late changes nothing; of one day's rows the greater text wins.
    for day, points, current in (("2024-01-03", "20", 20), ("2024-01-02", "90", 20), ("2024-01-03", "10", 20), ("2024-01-03", "30", 30)):
        state = land(day, points)
        assert [r.points for r in state.latest().collect()] == [current]
        assert [tuple(r) for r in state.totals().collect()] == [("7", 2023, 1, current)]
    assert not path_exists(spark, f"{scratch_dir}/state/stream/state")
