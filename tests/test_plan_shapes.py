"""Regression tests for the physical plans of performance-critical queries."""

import re

from barcast.cluster.limits import BLOCK_ROWS
from barcast.plans import browsing, features, ingest
from tests.support import physical_plan


def test_build_features_uses_one_shuffle_and_no_python_udfs(spark, market_dir):
    plan = physical_plan(features.build_features(spark, market_dir))
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(" in plan
    assert not re.search("Python|Arrow|Pandas|Join", plan)


def test_unselected_features_are_pruned(spark, market_dir):
    plan = physical_plan(
        features.build_features(spark, market_dir).select("bar_id", "target_movement")
    )
    assert not re.search("stddev|POWER|_gain", plan)


def test_symbol_filter_is_pushed_down_below_windows(spark, market_dir):
    plan = physical_plan(
        features.build_features(spark, market_dir).where("symbol = 'MID-QD'")
    )
    assert "MID-QD" in plan.partition("Exchange")[2]


def test_latest_bars_applies_limit_before_shuffle(spark, market_dir):
    plan = physical_plan(browsing.latest_bars(spark, market_dir))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_long_series_windows_are_partitioned_by_block(spark, market_dir, set_limit):
    set_limit(BLOCK_ROWS, 500)
    plan = physical_plan(features.bollinger_bands(spark, market_dir))
    assert re.search(r"Exchange hashpartitioning\(symbol#\d+, _block", plan)
    assert "SinglePartition" not in plan


def test_long_series_are_shuffled_and_windowed_once_without_self_join(
    spark, market_dir, set_limit
):
    baseline_plan = physical_plan(features.build_features(spark, market_dir))
    set_limit(BLOCK_ROWS, 500)
    plan = physical_plan(features.build_features(spark, market_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, _block", plan)) == 1
    assert plan.count("Window [") <= baseline_plan.count("Window [") + 3
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 2


def test_parsing_uses_no_python_udfs(spark, market_dir):
    for query in (ingest.validate_bar_files, ingest.validate_kline_polls):
        assert not re.search(
            "Python|Arrow|Pandas", physical_plan(query(spark, market_dir))
        )
