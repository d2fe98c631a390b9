"""Test that history and feature tables stay correct across reruns, interruptions and incremental loads."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from barcast.cluster.limits import BLOCK_ROWS
from barcast.jobs import history, refresh
from barcast.operators import series
from barcast.plans import ingest_sql
from barcast.sources.tables import read_table
from barcast.streaming.runner import split_into_loads
from tests.support import (
    HOUR,
    START,
    assert_same_rows,
    make_bar_rows,
    interrupted,
    random_walk,
    run_sql,
    shuffle_write_bytes,
    table,
)


def test_correction_rewrites_only_affected_bucket(spark, tmp_path):
    history_rows = [
        row
        for i in range(24)
        for row in make_bar_rows(f"S{i}", random_walk(40), 100 * i)
    ]
    correction = [
        (9000, "S3", START + 30 * HOUR, 1.0, 2.0, 0.5, 1.5, 1.0, START.replace(month=9))
    ]
    tables = [
        refresh.feature_table(spark, str(tmp_path)),
        history.bar_table(spark, str(tmp_path)),
    ]
    refresh.refresh_features(table(spark, "price_bars", history_rows), str(tmp_path), 0)
    files_before = [set(stored_table.read().inputFiles()) for stored_table in tables]
    refresh.refresh_features(table(spark, "price_bars", correction), str(tmp_path), 1)
    for stored_table, old_files in zip(tables, files_before, strict=True):
        assert (
            len(old_files) > 5
            and len(old_files - set(stored_table.read().inputFiles())) == 1
        )


def test_live_bars_take_precedence_regardless_of_merge_order_or_replays(
    spark, market_dir, tmp_path
):
    polls = read_table(spark, market_dir, "kline_polls")
    history.merge_polls(polls, str(tmp_path))
    history.merge_exports(read_table(spark, market_dir, "bar_files"), str(tmp_path))
    history.merge_polls(polls.filter("poll_id = 0"), str(tmp_path), load_id=1)
    expected = run_sql(ingest_sql.MERGE_LIVE_BARS, market_dir)
    assert set(expected["action"].to_pylist()) == {
        "inserted",
        "kept",
        "confirmed",
        "updated",
    }
    assert_same_rows(history.read_merged_history(spark, str(tmp_path)), expected)


def test_refresh_matches_full_rebuild_after_gaps_corrections_and_interruption(
    spark, tmp_path, monkeypatch
):
    def make_bars(month, symbol, closes, first_id):
        return make_bar_rows(symbol, closes, first_id, START.replace(month=month))

    initial = make_bars(1, "A", random_walk(40), 100) + make_bars(
        3, "A", random_walk(6, 1), 200
    )
    initial += make_bars(1, "B", random_walk(30), 300) + make_bars(
        5, "A", random_walk(3, 2), 400
    )
    incremental = make_bars(7, "A", random_walk(8, 3), 500) + make_bars(
        7, "C", random_walk(28), 600
    )
    correction = [
        (900, "A", START + 30 * HOUR, 1.0, 2.0, 0.5, 0.0, 1.0, START.replace(month=9))
    ]
    loads = [
        table(spark, "price_bars", rows) for rows in (initial, incremental, correction)
    ]
    output_dir = str(tmp_path)

    def assert_matches_rebuild(num_loads):
        expected = run_sql(
            ingest_sql.REFRESH_FEATURE_TABLE,
            price_bars=reduce(DataFrame.union, loads[:num_loads]),
        )
        assert_same_rows(refresh.feature_table(spark, output_dir).read(), expected)

    refresh.refresh_features(loads[0], output_dir, 0)
    refresh.refresh_features(loads[1], output_dir, 1)
    assert_matches_rebuild(2)
    with interrupted(monkeypatch, "features"):
        refresh.refresh_features(loads[2], output_dir, 2)
    refresh.refresh_features(loads[2], output_dir, 2)
    assert_matches_rebuild(3)


def test_refresh_shuffles_bars_instead_of_wide_feature_rows(spark, tmp_path):
    bars = table(spark, "price_bars", make_bar_rows("A", random_walk(4000)))
    before = shuffle_write_bytes(spark)
    refresh.refresh_features(bars, str(tmp_path), 0)
    assert (
        shuffle_write_bytes(spark) - before
        < 0.6 * refresh.feature_table(spark, str(tmp_path)).read().toArrow().nbytes
    )


def test_long_series_refresh_with_multiple_tasks_per_bucket_matches_rebuild(
    spark, tmp_path, set_limit, monkeypatch
):
    set_limit(BLOCK_ROWS, 60)
    monkeypatch.setattr(series, "_LANE_ROWS", 12)
    bars = table(
        spark,
        "price_bars",
        make_bar_rows("A", random_walk(150))
        + make_bar_rows("B", random_walk(40, 1), 200),
    )
    for load_id, condition in enumerate(["bar_id % 55 > 0", "bar_id % 55 = 0"]):
        refresh.refresh_features(bars.filter(condition), str(tmp_path), load_id)
    expected = run_sql(ingest_sql.REFRESH_FEATURE_TABLE, price_bars=bars)
    assert_same_rows(refresh.feature_table(spark, str(tmp_path)).read(), expected)
