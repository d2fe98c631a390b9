"""Incrementally refresh the feature table as new, late-arriving and corrected bars are loaded.

Alongside the features, the job stores the latest version of each bar with its indicator state, and bar counts per
symbol and month. A load therefore recomputes each series only from its earliest changed timestamp, and reads and
writes only the required symbol buckets and months. Bars are partitioned by bucket before features are computed, so
new feature rows can be written without another shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.cluster.scratch import materialize, scratch_scope
from barcast.cluster.skew import join_sized_summary, join_summary, last_per_key
from barcast.cluster.tasks import run_in_parallel
from barcast.columns import BAR_VALUES, DERIVED_COLUMNS
from barcast.jobs.history import BAR_KEY, LOAD_ORDER, bar_table
from barcast.jobs.intake import take_in_bars
from barcast.operators.features import IS_COMPLETE_COL, CONTEXT_BARS, derive_features
from barcast.operators.indicators import STATE_COL
from barcast.operators.selection import latest_rows
from barcast.operators.series import BucketSpec
from barcast.sources.stored import KeyedTable

# The bar just before a series' first change gets a new label, so it is recomputed and needs its own lookback window.
_LOOKBACK_BARS = CONTEXT_BARS + 1


def feature_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the feature table that the refresh job maintains under ``folder``."""
    return KeyedTable(spark, f"{folder}/features", BAR_KEY)


def _start_month_by_bucket(
    change_starts: DataFrame, monthly_counts: DataFrame, bucket: Column
) -> dict[int, date]:
    """Return the first month to read for each affected bucket, covering its changed bars and their lookback."""
    changed = change_starts.select("symbol", F.trunc("since", "month").alias("changed"))
    prior_months = monthly_counts.join(changed, "symbol").filter("month < changed")
    later_months = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_bar_count = F.coalesce(F.sum("count").over(later_months), F.lit(0))
    lookback = prior_months.withColumn("found_later", later_bar_count).filter(
        F.col("found_later") < _LOOKBACK_BARS
    )
    return dict(
        lookback.select("symbol", "month")
        .union(changed)
        .groupBy(bucket)
        .agg(F.min("month"))
        .collect()
    )


def _select_bars_to_recompute(
    load: DataFrame, change_starts: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Return the latest version of each bar ``affected`` by the load, plus the bars in their lookback windows."""
    changed_series = join_summary(stored_bars, change_starts, "symbol")
    later_bars = changed_series.filter("timestamp >= since").select(*load.columns)
    lookback_bars = latest_rows(
        changed_series.filter("timestamp < since"), _LOOKBACK_BARS
    )
    context = lookback_bars.select(
        *load.columns, STATE_COL, (F.col("recency") == 1).alias("affected")
    )
    return context.unionByName(
        _get_latest_bars(later_bars.union(load)), allowMissingColumns=True
    )


def _get_latest_bars(bars: DataFrame) -> DataFrame:
    return last_per_key(bars, BAR_KEY, LOAD_ORDER).withColumn("affected", F.lit(True))


@scratch_scope()
def refresh_features(load: DataFrame, folder: str, load_id: int) -> None:
    """Apply a load of raw bars incrementally, so that the stored features match a full rebuild from all loads so far.

    The operation is idempotent. An interrupted load must be rerun before the next load is applied.
    """
    spark = load.sparkSession
    bars = bar_table(spark, folder)
    monthly_counts = KeyedTable(spark, f"{folder}/month_sizes", ("symbol", "month"))
    valid_bars = take_in_bars(load, folder, load_id).select(
        *BAR_KEY, "bar_id", *BAR_VALUES, "loaded_at"
    )
    if monthly_counts.exists():
        change_starts = valid_bars.groupBy("symbol").agg(
            F.min("timestamp").alias("since")
        )
        start_months = _start_month_by_bucket(
            change_starts, monthly_counts.read(), bars.bucket()
        )
        pending = _select_bars_to_recompute(
            valid_bars, change_starts, bars.read(start_months)
        )
    else:
        start_months = None
        pending = _get_latest_bars(valid_bars)
    pending = materialize(pending)
    derived = derive_features(
        pending, buckets=BucketSpec(bars.bucket(), bars.bucket_count())
    ).filter("affected")
    affected_keys = pending.filter("affected").select(*BAR_KEY)
    first_affected = materialize(
        affected_keys.groupBy("symbol").agg(F.min("timestamp").alias("first_affected"))
    )
    symbol_count = first_affected.count()

    def select_unaffected(stored: DataFrame) -> DataFrame:
        joined = join_sized_summary(
            stored, first_affected, symbol_count, "symbol", "left"
        )
        return joined.filter("first_affected IS NULL OR timestamp < first_affected")

    complete_features = derived.filter(IS_COMPLETE_COL).select(
        *BAR_KEY, "bar_id", *BAR_VALUES, *DERIVED_COLUMNS
    )
    run_in_parallel(
        spark,
        lambda: feature_table(spark, folder).rewrite(
            affected_keys, select_unaffected, complete_features
        ),
        lambda: bars.rewrite(
            affected_keys,
            select_unaffected,
            derived.select(*valid_bars.columns, STATE_COL),
        ),
    )
    monthly_counts.replace(
        bars.read(start_months)
        .groupBy("symbol", F.trunc("timestamp", "month").alias("month"))
        .count()
    )
