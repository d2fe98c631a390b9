"""Test that a stream failing after a write replays the micro-batch without data loss or duplicates."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from barcast.cluster.scratch import materialize
from barcast.jobs.history import bar_table
from barcast.plans import streams, streams_sql
from barcast.sources.tables import read_table
from barcast.streaming import bars, features, grading, runner
from tests.market import make_export_csv
from tests.support import (
    HOUR,
    assert_same_rows,
    make_bar_rows,
    random_walk,
    run_sql,
    table,
    to_pandas,
)


@pytest.fixture
def failing_once(monkeypatch):
    """Fail the second micro-batch after processing but before the commit, then restart the stream immediately."""
    failed_batches = []

    def start_with_failure(stream, process_batch, folder, every):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batches:
                failed_batches.append(batch_id)
                raise OSError("lost before the commit")

        query = runner.start_stream(stream, process_then_fail, folder, every)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            query = runner.start_stream(stream, process_batch, folder, every)
        return query

    for module in (bars, features, grading):
        monkeypatch.setattr(module, "start_stream", start_with_failure)
    yield
    assert failed_batches == [1]


@pytest.mark.usefixtures("failing_once")
@pytest.mark.parametrize(
    "name",
    [
        "stream_closed_bars",
        "stream_trade_bars",
        "stream_features",
        "stream_forecast_grading",
    ],
)
def test_batch_replay_is_idempotent(spark, market_dir, name):
    assert_same_rows(
        getattr(streams, name)(spark, market_dir),
        run_sql(getattr(streams_sql, name.upper()), market_dir),
    )


def test_batch_does_not_materialize_feature_rows(spark, tmp_path, monkeypatch):
    materialized_columns = set()
    monkeypatch.setattr(
        features,
        "materialize",
        lambda df: materialized_columns.update(df.columns) or materialize(df),
    )
    batch_df = table(spark, "price_bars", make_bar_rows("A", random_walk(40)))
    output_df, _ = features.extend_series(
        spark, batch_df, ("loaded_at",), str(tmp_path), 0
    )
    assert output_df.count() == 15 and "rsi" in output_df.columns
    assert materialized_columns and "rsi" not in materialized_columns


def test_late_arriving_csv_does_not_overwrite_newer_bars(spark, tmp_path):
    (tmp_path / "in" / "A").mkdir(parents=True)
    now = datetime.now().timestamp()
    for name, closes, age in (
        ("2", [5.0, 5.0], HOUR),
        ("1", [4.0, 4.0, 4.0], timedelta(days=30)),
    ):
        path = tmp_path / "in" / "A" / f"{name}.csv"
        path.write_text(make_export_csv(row[1:] for row in make_bar_rows("A", closes)))
        os.utime(path, (now, now - age.total_seconds()))
        bars.start_export_stream(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).awaitTermination()
    actual = to_pandas(bar_table(spark, str(tmp_path / "out")).read(), "timestamp")
    assert list(zip(actual.file_id, actual.close, strict=True)) == [
        (2, 5.0),
        (2, 5.0),
        (1, 4.0),
    ]


def test_late_arriving_polls_do_not_overwrite_latest_bars(spark, market_dir, tmp_path):
    for load in reversed(
        runner.split_into_loads(
            read_table(spark, market_dir, "kline_polls"), "fetched_at", 2
        )
    ):
        load.write.mode("append").parquet(str(tmp_path / "in"))
        bars.start_board_stream(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).awaitTermination()
    latest_bars = (
        bars.latest_bar_table(spark, str(tmp_path / "out")).read().drop("position")
    )
    assert_same_rows(latest_bars, run_sql(streams_sql.STREAM_LATEST_BAR, market_dir))
