"""Partitioning, caching and concurrency helpers for improving cluster utilization."""

import operator
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def partition_count(rows: DataFrame) -> int:
    """Return the number of partitions in a materialized or cached DataFrame."""
    return rows.rdd.getNumPartitions()


def core_count(rows: DataFrame) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return rows.sparkSession.sparkContext.defaultParallelism


def target_partition_count(rows: DataFrame) -> int:
    """Return a partition count for compute-heavy work on small data, which AQE would coalesce too aggressively."""
    return max(
        2 * core_count(rows),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are left unchanged."""
    return (
        rows
        if partition_count(rows) > core_count(rows)
        else rows.repartition(core_count(rows))
    )


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a materialized DataFrame within the context for repeated passes. Lost blocks are reread from storage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_and_cache(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Like :func:`kept`, but first repartition a small scan across all cores."""
    return kept(repartition_if_small(rows))


def map_in_parallel(
    spark: SparkSession, func: Callable, items: Iterable, at_once: int = 10
) -> list:
    """Apply ``func`` to each item in a thread pool, overlapping short Spark jobs to reduce idle time."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run independent functions concurrently and return their results."""
    return map_in_parallel(spark, operator.call, funcs)
