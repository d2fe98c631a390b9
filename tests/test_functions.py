"""Edge-case tests for row-level column expressions."""

import math
import sys
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.cluster.results import create_small_df
from barcast.functions.times import interval_start


def evaluate(spark, column_fn, values, data_type):
    df = create_small_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    return [
        row.result
        for row in df.orderBy("place")
        .select(column_fn(F.col("value")).alias("result"))
        .collect()
    ]


def parse(spark, parser, texts):
    return evaluate(spark, lambda _: F.expr(parser("value")), texts, "string")


def test_interval_start_ignores_dst_in_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 59, 59, 999000)
    assert evaluate(spark, interval_start, [dst_gap_time], "timestamp_ntz") == [
        datetime(2024, 3, 10, 2)
    ]
    quarter_hour_starts = evaluate(
        spark, lambda col: interval_start(col, 15), [dst_gap_time], "timestamp_ntz"
    )
    assert quarter_hour_starts == [datetime(2024, 3, 10, 2, 45)]
    with pytest.raises(ValueError, match="7 minutes"):
        interval_start(F.col("value"), 7)
