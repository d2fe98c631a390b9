"""Tests for connected components and running totals across multiple partitions."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from barcast.cluster.results import create_small_df
from barcast.llm.components import connected_components
from barcast.llm.rows import with_running_total
from tests.llm.corpus import reference_components


@pytest.fixture(autouse=True)
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_chains_stars_and_self_loops_resolve_to_min_node_id(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1400), 400)
    edges = [
        *itertools.pairwise(shuffled_nodes),
        *itertools.pairwise(range(-50, 100)),
        (7000, 7000),
    ]
    edges += [(5000, leaf) for leaf in range(4000, 4300)] * 2
    expected = reference_components(set(itertools.chain(*edges)), edges)
    actual = connected_components(
        create_small_df(spark, edges, "node bigint, parent bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_running_totals_restart_for_each_group(spark):
    df = spark.range(500).selectExpr("id", "int(id < 20) AS part", "id % 7 AS weight")
    for row in with_running_total(df, "part", ["id"], F.col("weight")).collect():
        group = range(20) if row.part else range(20, 500)
        assert (row.before, row.total) == (
            sum(n % 7 for n in group if n < row.id),
            sum(n % 7 for n in group),
        )
