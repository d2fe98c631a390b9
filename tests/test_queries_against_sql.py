"""Compare queries with their reference SQL on synthetic market data containing edge cases."""

import importlib

import pytest

from barcast.cluster.limits import BLOCK_ROWS, BROADCAST_ROWS
from barcast.jobs.exploration import explore
from barcast.plans import (
    browsing,
    datasets,
    exploration,
    features,
    grading,
    ingest,
    streams,
)
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_REFERENCE_SQL = {
    name.lower(): (getattr(module, name.lower()), sql)
    for module in (ingest, features, browsing, exploration, datasets, grading, streams)
    for name, sql in vars(importlib.import_module(f"{module.__name__}_sql")).items()
    if name.isupper()
    and getattr(getattr(module, name.lower(), None), "__module__", None)
    == module.__name__
}

SERIES_OR_SUMMARY_QUERIES = """
    build_features causal_features rolling_close_stats rolling_range_stats rolling_return_stats lags_and_labels
    bollinger_bands live_feature_drift sort_bars history_windows series_continuity volatility_regime close_histogram
    grade_forecasts refresh_feature_table stream_features
""".split()


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, market_dir, name):
    query, sql = QUERIES_WITH_REFERENCE_SQL[name]
    expected = run_sql(sql, market_dir)
    assert len(expected) > 0
    assert_same_rows(query(spark, market_dir), expected)


@pytest.mark.parametrize("name", SERIES_OR_SUMMARY_QUERIES)
def test_query_matches_reference_sql_with_block_partitioning_and_shuffle_joins(
    spark, market_dir, set_limit, name
):
    set_limit(BLOCK_ROWS, 150)
    set_limit(BROADCAST_ROWS, 2)
    query, sql = QUERIES_WITH_REFERENCE_SQL[name]
    assert_same_rows(query(spark, market_dir), run_sql(sql, market_dir))


@pytest.mark.parametrize(
    "name",
    [
        "build_features",
        "read_bar_files",
        "decode_klines",
        "resample_trades",
        "grade_forecasts",
        "cold_start_features",
    ],
)
def test_query_matches_reference_sql_on_shared_tables(spark, data_root, name):
    query, sql = QUERIES_WITH_REFERENCE_SQL[name]
    assert_same_rows(
        query(spark, str(data_root / "sf0.01")), run_sql(sql, data_root / "sf0.01")
    )
