"""Skew-aware window computations over ordered series of any length.

A window partitioned by symbol processes an entire series in one task, so that approach is only used for short series.
Long series are indexed using range partitioning and split into fixed-size blocks, each padded with the overlap rows
that its window frames need. Both paths then use the same window expressions and produce the same results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.cluster.limits import BLOCK_ROWS, BROADCAST_ROWS
from barcast.cluster.scratch import materialize
from barcast.cluster.skew import MAX_HEAVY_KEYS, isin_null_safe, compute_key_stats
from barcast.cluster.tasks import target_partition_count
from barcast.columns import BAR_ORDER
from barcast.functions.formulas import Formulas, aggregate, with_formulas

# The 1-based row index within a series, and the total row count of that series.
INDEX = "_index"
LENGTH = "_length"

_BLOCK = "_block"
_BORROWED = "_borrowed"
_LANE = "_lane"
_UNCUT = -1

# Window functions are expensive per byte, so small tables benefit from more tasks than AQE would assign.
_MIN_TASK_ROWS = 8_000

# Target rows per task within a bucket, small enough to sort in memory with all feature columns.
_LANE_ROWS = 200_000


class BucketSpec(NamedTuple):
    """A table's bucketing scheme: each key's 0-based bucket ``number`` and the total bucket ``count``."""

    number: Column
    count: int


def _number_by_range(
    rows: DataFrame, key: str, order: Sequence[str], few_keys: bool
) -> DataFrame:
    """Number rows within range partitions, then offset them by the series' row count in preceding partitions."""
    sorted_df = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    # Range boundaries are resampled on every execution, so materialize the IDs before anything depends on them.
    id_columns = {
        "_range": F.spark_partition_id(),
        "_stamp": F.monotonically_increasing_id(),
    }
    with_ids_df = materialize(sorted_df.withColumns(id_columns))
    range_stats_df = with_ids_df.groupBy(key, "_range").agg(
        F.count("*").alias("_rows"), F.max("_stamp").alias("_last")
    )
    series_window = Window.partitionBy(key)
    offsets_df = range_stats_df.select(
        key,
        "_range",
        (F.sum("_rows").over(series_window.orderBy("_range")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(series_window).alias(LENGTH),
    )
    # The number of offsets is at most the number of keys plus the number of shuffle partitions.
    joined_df = with_ids_df.join(
        F.broadcast(offsets_df) if few_keys else offsets_df, [key, "_range"]
    )
    return joined_df.select(
        *rows.columns, (F.col("_stamp") + F.col("_shift")).alias(INDEX), LENGTH
    )


def _split_by_series_length(
    rows: DataFrame, key: str, order: Sequence[str], long_keys: list
) -> tuple[DataFrame, DataFrame | None]:
    """Return the short series unchanged and the long series with row numbers (``None`` if there are no long series).

    Long series are selected with a filter when there are few and with a join when there are many. If there are too
    many keys to broadcast, all series are treated as long.
    """
    if not long_keys:
        return rows, None
    if len(long_keys) < MAX_HEAVY_KEYS:
        is_long = isin_null_safe(key, long_keys)
        return rows.filter(~is_long), _number_by_range(
            rows.filter(is_long), key, order, few_keys=True
        )
    long_keys_df = materialize(
        rows.groupBy(key)
        .count()
        .filter(F.col("count") > BLOCK_ROWS.of(rows))
        .select(key)
    )
    if long_keys_df.count() > BROADCAST_ROWS.of(rows):
        return rows.filter(F.lit(False)), _number_by_range(
            rows, key, order, few_keys=False
        )
    short_df, long_df = (
        rows.join(F.broadcast(long_keys_df), key, how).select(*rows.columns)
        for how in ("anti", "semi")
    )
    return short_df, _number_by_range(long_df, key, order, few_keys=True)


def number_rows(
    rows: DataFrame, key: str = "symbol", order: Sequence[str] = BAR_ORDER
) -> DataFrame:
    """Add ``INDEX`` and ``LENGTH``. The key must be non-null, and ``order`` must be unique within each series."""
    short_df, long_df = _split_by_series_length(
        rows, key, order, compute_key_stats(rows, key).heavy_keys
    )
    window = f"PARTITION BY {key} ORDER BY {', '.join(order)}"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    short_df = with_formulas(
        short_df,
        {
            INDEX: f"bigint(row_number() OVER ({window}))",
            LENGTH: f"count(*) OVER ({unbounded_window})",
        },
    )
    return short_df if long_df is None else short_df.unionByName(long_df)


def _explode_into_blocks(numbered: DataFrame, before: int, after: int) -> DataFrame:
    """Assign each row to its block and replicate it to every other block whose window frames include it."""
    block_size = BLOCK_ROWS.of(numbered)

    def build_block_expr(index_expr: str) -> str:
        return f"({index_expr} - 1) DIV {block_size}"

    first_block = build_block_expr(f"greatest({INDEX} - {after}, 1)")
    last_block = build_block_expr(f"least({INDEX} + {before}, {LENGTH})")
    exploded_df = with_formulas(
        numbered, {_BLOCK: f"explode(sequence({first_block}, {last_block}))"}
    ).drop(LENGTH)
    return with_formulas(
        exploded_df, {_BORROWED: f"{_BLOCK} != {build_block_expr(INDEX)}"}
    )


@dataclass(frozen=True)
class Series:
    """A DataFrame partitioned for window computations. Chain column additions, then get the result with :meth:`rows`.

    Every row has an ``INDEX``. Window frames are row-based, not time-based.
    """

    frame: DataFrame
    key: str
    order: tuple[str, ...]
    before: int
    after: int
    is_cut: bool = False
    has_lanes: bool = False

    @classmethod
    def arrange(
        cls,
        rows: DataFrame,
        key: str = "symbol",
        order: Sequence[str] = BAR_ORDER,
        *,
        before: int = 0,
        after: int = 0,
        all_short: bool = False,
        buckets: BucketSpec | None = None,
    ) -> Series:
        """Partition rows for window frames of at most ``before`` preceding and ``after`` following rows.

        Runs one count job to detect long series, unless the caller sets ``all_short`` to indicate there are none.
        The key must be non-null, and ``order`` must be unique within each series. With ``buckets``, each task holds
        rows from a single bucket, so the result can be written without another shuffle.
        """
        key_stats = None if all_short else compute_key_stats(rows, key)
        df, long_df = _split_by_series_length(
            rows, key, order, key_stats.heavy_keys if key_stats else []
        )
        if long_df is not None:
            short_df = with_formulas(df, {_BLOCK: f"{_UNCUT}L", _BORROWED: "false"})
            df = short_df.unionByName(
                _explode_into_blocks(long_df, before, after), allowMissingColumns=True
            )
        series = cls(df, key, tuple(order), before, after, is_cut=long_df is not None)
        if buckets:
            partitions_per_bucket = 1 + (
                key_stats.rows if key_stats else rows.count()
            ) // (buckets.count * _LANE_ROWS)
            partition_id = (
                buckets.number * partitions_per_bucket
                + F.pmod(F.xxhash64(*series.partition), F.lit(partitions_per_bucket))
            ).cast("int")
            repartitioned_df = df.withColumn(_LANE, partition_id).repartitionById(
                buckets.count * partitions_per_bucket, _LANE
            )
            series = replace(series, frame=repartitioned_df, has_lanes=True)
        elif key_stats:
            num_partitions = min(
                target_partition_count(rows), 2 + key_stats.rows // _MIN_TASK_ROWS
            )
            series = replace(
                series, frame=df.repartition(num_partitions, *series.partition)
            )
        row_number_expr = f"bigint(row_number() OVER ({series.window}))"
        return series.with_columns(
            {
                INDEX: (
                    f"coalesce({INDEX}, {row_number_expr})"
                    if series.is_cut
                    else row_number_expr
                )
            }
        )

    @property
    def partition(self) -> tuple[str, ...]:
        """The window partition columns, which identify one series or one block of a long series."""
        columns = (self.key, _BLOCK) if self.is_cut else (self.key,)
        return (*columns, _LANE) if self.has_lanes else columns

    @property
    def window(self) -> str:
        """The ordered window spec, shared by all steps so that they need only one shuffle."""
        return (
            f"PARTITION BY {', '.join(self.partition)} ORDER BY {', '.join(self.order)}"
        )

    def require_reach(self, before: int = 0, after: int = 0) -> None:
        """Raise ``ValueError`` if the requested lookback or lookahead exceeds the configured block overlap."""
        if before > self.before or after > self.after:
            raise ValueError(
                f"needs a reach of ({before}, {after}) rows, arranged for ({self.before}, {self.after})"
            )

    def lag(self, value: str, rows: int = 1) -> str:
        """Build a SQL ``lag`` expression for ``value`` with an offset of ``rows``."""
        self.require_reach(before=rows)
        return f"lag({value}, {rows}) OVER ({self.window})"

    def lead(self, value: str, rows: int = 1) -> str:
        """Build a SQL ``lead`` expression for ``value`` with an offset of ``rows``."""
        self.require_reach(after=rows)
        return f"lead({value}, {rows}) OVER ({self.window})"

    def trailing(self, agg_expr: str, rows: int) -> str:
        """Build a rolling aggregate, such as ``avg(close)``, over ``rows`` rows ending at the current row."""
        self.require_reach(before=rows - 1)
        return f"{agg_expr} OVER ({self.window} ROWS {rows - 1} PRECEDING)"

    def so_far(self, agg_expr: str) -> str:
        """Build a cumulative aggregate up to the current row. In a long series, it only covers the current block."""
        return f"{agg_expr} OVER ({self.window} ROWS UNBOUNDED PRECEDING)"

    def with_columns(self, formulas: Formulas) -> Series:
        """Add or replace columns."""
        return replace(self, frame=with_formulas(self.frame, formulas))

    def with_running_max(self, column: str) -> Series:
        """Replace a column with its running maximum within the series."""
        return self._with_running(column, "max({})", "greatest")

    def with_forward_fill(self, column: str) -> Series:
        """Forward-fill a column with the last non-null value in the series, with no lookback limit."""
        return self._with_running(column, "last({}, true)", "coalesce")

    def _with_running(self, column: str, agg_template: str, merge_func: str) -> Series:
        """Compute a running aggregate per block, then merge in the carry-over from one-row summaries of earlier blocks.

        The summaries are materialized first, using only the long series and the required columns.
        """
        if not self.is_cut:
            return self.with_columns({column: self.so_far(agg_template.format(column))})
        df = with_formulas(
            self.frame,
            {
                column: self.so_far(
                    agg_template.format(f"if({_BORROWED}, null, {column})")
                )
            },
        )
        block_summaries_df = aggregate(
            df.filter(f"{_BLOCK} != {_UNCUT}"),
            self.partition,
            {column: f"max_by({column}, {INDEX})"},
        )
        preceding_window = f"PARTITION BY {self.key} ORDER BY {_BLOCK} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        carryover_df = block_summaries_df.selectExpr(
            *self.partition,
            f"{agg_template.format(column)} OVER ({preceding_window}) AS _carried",
        )
        carryover_df = materialize(carryover_df)
        can_broadcast = carryover_df.count() <= BROADCAST_ROWS.of(carryover_df)
        joined_df = df.join(
            F.broadcast(carryover_df) if can_broadcast else carryover_df,
            list(self.partition),
            "left",
        )
        return replace(
            self,
            frame=with_formulas(
                joined_df, {column: f"{merge_func}({column}, _carried)"}
            ).drop("_carried"),
        )

    def rows(self) -> DataFrame:
        """Return each input row exactly once, with its ``INDEX`` and the added columns."""
        result_df = (
            self.frame.filter(f"NOT {_BORROWED}").drop(_BLOCK, _BORROWED)
            if self.is_cut
            else self.frame
        )
        return result_df.drop(_LANE) if self.has_lanes else result_df
