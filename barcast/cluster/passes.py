"""Distributed, vectorized processing of Arrow batches with NumPy."""

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.cluster.tasks import partition_count

# Maximum number of partial results per key combined in a single merge step.
FAN_IN = 32

_PARTIALS = "key bigint, source bigint, value binary"


def as_array(names: Sequence[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in names)})")


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if len(arrays) == 0:
        return np.empty((0, 0))
    combined = (
        arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray],
    array_col: Column,
    result_type: str = "double",
) -> Column:
    """Apply ``func`` to an array column as an Arrow UDF. It takes a matrix and returns one value per row."""

    @F.arrow_udf(result_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(batch)))

    return apply(array_col)


def serialize_batches(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch into one row. Caching the result avoids converting to Arrow on every pass."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize_partition, "block binary")


def deserialize_batches(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Deserialize rows produced by :func:`serialize_batches` into Arrow batches."""
    return (
        pa.ipc.open_stream(block.as_buffer()).read_next_batch()
        for block in blocks["block"]
    )


def _merge_by_key(
    entries: Iterable[tuple[int, Any]], merge: Callable
) -> dict[int, Any]:
    totals = {}
    for key, value in entries:
        totals[key] = merge(totals[key], value) if key in totals else value
    return totals


def _serialize_partial(key: int, source: int, value: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": [key], "source": [source], "value": [pickle.dumps(value)]}
    )


def _deserialize_partials(partials: pa.Table) -> Iterator[tuple[int, Any]]:
    """Deserialize partial results in partition order, so sums do not depend on task completion order."""
    return (
        (row["key"], pickle.loads(row["value"]))
        for row in partials.sort_by("source").to_pylist()
    )


def reduce_batches(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[tuple[int, Any]]],
    merge: Callable[[Any, Any], Any] = operator.add,
    finish: Callable[[int, Any], Any] | None = None,
) -> dict[int, Any]:
    """Map each batch of a materialized or cached DataFrame to key-value pairs and reduce by key, in one pass.

    Results are NumPy values whose size depends on the model, not on the data. They are merged within each task, then
    tree-reduced through shuffles, ``FAN_IN`` at a time. ``finish(key, total)`` shrinks a total before it is collected.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = _merge_by_key(
            (entry for batch in batches for entry in map_batch(batch)), merge
        )
        return (
            _serialize_partial(key, TaskContext.get().partitionId(), total)
            for key, total in totals.items()
        )

    def merge_level(partials: DataFrame, is_last: bool) -> DataFrame:
        def merge_group(group: pa.Table) -> pa.Table:
            [(key, total)] = _merge_by_key(_deserialize_partials(group), merge).items()
            result = finish(key, total) if finish and is_last else total
            return pa.Table.from_batches(
                [_serialize_partial(key, group["source"][0].as_py(), result)]
            )

        bucketed_df = partials.withColumn("source", F.floor(F.col("source") / FAN_IN))
        return bucketed_df.groupBy("key", "source").applyInArrow(merge_group, _PARTIALS)

    partials, num_sources = df.mapInArrow(
        aggregate_partition, _PARTIALS
    ), partition_count(df)
    while num_sources > FAN_IN:
        partials, num_sources = merge_level(partials, is_last=False), math.ceil(
            num_sources / FAN_IN
        )
    if finish:
        partials = merge_level(partials, is_last=True)
    return _merge_by_key(_deserialize_partials(partials.toArrow()), merge)
