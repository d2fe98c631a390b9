"""Helpers for starting streaming queries and replaying recorded tables through them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast.cluster.scratch import scratch_scope
from barcast.functions.times import time_literal

REPLAY_LOADS = 3


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints under ``folder``.

    With a trigger interval such as ``"60 seconds"`` the query keeps running; otherwise it processes the available data
    and stops. After a failure Spark retries the uncommitted batch with the same rows and batch ID, so
    ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(scratch_scope()(process_batch))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def split_into_loads(
    df: DataFrame, arrival_col: str, num_loads: int = REPLAY_LOADS
) -> list[DataFrame]:
    """Split ``df`` into roughly equal loads in arrival order. Rows with the same arrival time share a load."""
    cutoffs = df.agg(
        F.percentile_approx(
            arrival_col, [i / num_loads for i in range(1, num_loads)], 100
        )
    ).first()[0]
    if cutoffs is None:
        return [df] * num_loads
    arrived_by = [
        F.lit(False),
        *(F.col(arrival_col) <= time_literal(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        df.filter(~previous & current) for previous, current in pairwise(arrived_by)
    ]


@dataclass(frozen=True)
class RecordedFeed:
    """A recorded feed with its arrival-time column and the landing directory that the stream reads from."""

    rows: DataFrame
    arrival: str
    landing_dir: str


def replay(
    feeds: Sequence[RecordedFeed],
    start_query: Callable[[], StreamingQuery],
    num_loads: int = REPLAY_LOADS,
) -> None:
    """Backfill a stream by landing the feeds one load at a time and restarting from the checkpoint for each load."""
    loads_by_feed = [
        split_into_loads(feed.rows, feed.arrival, num_loads) for feed in feeds
    ]
    for load in zip(*loads_by_feed, strict=True):
        for feed, df in zip(feeds, load, strict=True):
            df.write.mode("append").parquet(feed.landing_dir)
        start_query().awaitTermination()
