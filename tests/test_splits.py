"""Test dataset splits on very small inputs and across different data layouts."""

import hashlib
import math

import numpy as np
import pytest

from barcast.cluster.limits import BLOCK_ROWS
from barcast.ml import splits
from barcast.ml.splits import (
    KEY_PREFIX,
    fold_number,
    key_prefix,
    with_shuffle_rank,
    with_split,
    with_time_period,
)
from tests.support import assert_same_rows, to_pandas


def make_labelled_rows(spark, count):
    return spark.range(count).selectExpr(
        "id AS bar_id",
        "int(id % 3 = 0) AS label",
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2024-01-01') AS timestamp",
    )


@pytest.mark.parametrize("count", [0, 1, 3, 15, 16])
def test_split_and_folds_have_exact_sizes_in_shuffle_order(spark, count):
    df = make_labelled_rows(spark, count)
    assigned = with_split(df).withColumn("fold", fold_number(df, 5)).collect()
    assigned.sort(key=lambda row: hashlib.md5(f"42:{row.bar_id}".encode()).hexdigest())
    test_size = math.ceil(count / 5)
    assert [row.split for row in assigned] == ["test"] * test_size + ["train"] * (
        count - test_size
    )
    folds = np.array_split(range(count), 5)
    assert [row.fold for row in assigned] == [
        fold for fold, indices in enumerate(folds, start=1) for _ in indices
    ]


def test_ranks_are_independent_of_partitioning_and_bucket_count(spark, set_limit):
    df = make_labelled_rows(spark, 600)
    expected = with_shuffle_rank(df, "rank", by="label").toArrow()
    set_limit(BLOCK_ROWS, 1)
    assert_same_rows(with_shuffle_rank(df.repartition(5), "rank", by="label"), expected)


@pytest.mark.parametrize(
    ("count", "periods"),
    [(5, []), (6, [0, 1, 2, 3, 4, 5]), (8, [0, 0, 0, 1, 2, 3, 4, 5])],
)
def test_remainder_timestamps_are_assigned_to_first_train_period(spark, count, periods):
    assert (
        list(
            to_pandas(
                with_time_period(make_labelled_rows(spark, count)), "bar_id"
            ).period
        )
        == periods
    )


@pytest.mark.parametrize("seed", [splits.SEED, 7])
def test_precomputed_key_prefix_preserves_folds_despite_collisions(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(splits, "_PREFIX_DIGITS", 2)
    base_df = make_labelled_rows(spark, 3000)
    expected, actual = (
        df.select("bar_id", fold_number(df, 5, by="label", seed=seed).alias("fold"))
        for df in (base_df, base_df.withColumn(KEY_PREFIX, key_prefix(base_df)))
    )
    assert_same_rows(actual, expected)
