"""Tests for scratch storage, configurable limits and aggregation passes."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.cluster import files, passes
from barcast.cluster.limits import BLOCK_ROWS
from barcast.cluster.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from barcast.cluster.tasks import run_in_parallel
from barcast.operators.moments import grouped_moments


def make_fake_session(master, shared_folder=None):
    """Create a stub SparkSession, since tests cannot start a real cluster."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: shared_folder}, sparkContext=context
    )


def test_cluster_requires_shared_folder_config():
    assert (
        get_shared_folder(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_fake_session(master))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(5))
    with scratch_scope():
        scoped_folders = run_in_parallel(
            spark,
            lambda: create_scratch_folder(spark, "a"),
            lambda: create_scratch_folder(spark, "b"),
        )
        assert all(files.exists(spark, folder) for folder in scoped_folders)
    assert not any(files.exists(spark, folder) for folder in scoped_folders)
    assert unscoped_df.count() == 5


def test_limit_must_be_positive(spark, set_limit):
    set_limit(BLOCK_ROWS, 0)
    with pytest.raises(ValueError, match=BLOCK_ROWS.key):
        BLOCK_ROWS.of(spark.range(1))


def test_multilevel_tree_aggregation_preserves_precision(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    df = spark.range(1000, numPartitions=11).selectExpr(
        "id % 2 AS half", "1e9 + id % 7 AS a", "0.1D AS b"
    )
    moments = grouped_moments(df, ["a", "b"], F.col("half"))
    for group_key in (0, 1):
        offsets = np.arange(group_key, 1000, 2) % 7
        assert moments[group_key].count == 500
        assert moments[group_key].scatter[0, 0] == pytest.approx(
            500 * offsets.var(), rel=1e-7
        )
        assert moments[group_key].scatter[1, 1] == 0
