"""Bar history tables with one current row per symbol and timestamp. All operations are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.cluster.scratch import scratch_scope
from barcast.columns import BAR_VALUES
from barcast.functions.formulas import with_formulas
from barcast.jobs.intake import take_in_bars, take_in_exports, take_in_polls
from barcast.sources.exports import DELIVERY_ORDER, get_complete_bars
from barcast.sources.klines import POLL_ORDER, complete_klines
from barcast.sources.stored import KeyedTable

BAR_KEY = ("symbol", "timestamp")

# Sort order for versions of the same bar, from oldest to newest.
LOAD_ORDER = ("loaded_at", "bar_id")


def bar_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the bar table stored under a job's ``folder``."""
    return KeyedTable(spark, f"{folder}/bars", BAR_KEY)


def upsert_bars(raw_bars: DataFrame, folder: str, load_id: int) -> None:
    """Upsert a batch of raw bars, keeping the latest valid version of each bar regardless of batch order."""
    valid_bars = take_in_bars(raw_bars, folder, load_id).select(
        *BAR_KEY, "bar_id", *BAR_VALUES, "loaded_at"
    )
    bar_table(raw_bars.sparkSession, folder).upsert(valid_bars, LOAD_ORDER)


_VALUE_FIELDS = ", ".join(f"{name} double" for name in BAR_VALUES)

# A merged history stores each source's latest version of a bar. Versions are ordered by their leading struct fields.
_SOURCE_SCHEMAS = {
    "exported": f"struct<delivered_at timestamp_ntz, file_id bigint, line_no int, {_VALUE_FIELDS}>",
    "live": f"struct<fetched_at timestamp_ntz, poll_id bigint, position int, {_VALUE_FIELDS}>",
}


def _merge_source(
    bars: DataFrame, source: str, order: tuple[str, ...], folder: str
) -> None:
    versions = {
        name: F.struct(*order, *BAR_VALUES) if name == source else F.lit(None)
        for name in _SOURCE_SCHEMAS
    }
    updates = bars.select(
        *BAR_KEY,
        *(
            version.cast(_SOURCE_SCHEMAS[name]).alias(name)
            for name, version in versions.items()
        ),
    )
    latest_versions = [F.max(name).alias(name) for name in _SOURCE_SCHEMAS]
    bar_table(bars.sparkSession, folder).rewrite(
        updates,
        lambda existing: existing.union(updates)
        .groupBy(*BAR_KEY)
        .agg(*latest_versions),
    )


@scratch_scope()
def merge_exports(exports: DataFrame, folder: str, load_id: int = 0) -> None:
    """Upsert complete bars from CSV exports into the merged history."""
    _merge_source(
        get_complete_bars(take_in_exports(exports, folder, load_id)),
        "exported",
        DELIVERY_ORDER,
        folder,
    )


@scratch_scope()
def merge_polls(polls: DataFrame, folder: str, load_id: int = 0) -> None:
    """Upsert closed bars from live polls into the merged history. Bars that are still open are excluded."""
    _merge_source(
        complete_klines(take_in_polls(polls, folder, load_id)).filter("is_closed"),
        "live",
        POLL_ORDER,
        folder,
    )


def read_merged_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the merged bars. Live values take precedence over exported ones; ``action`` holds the merge outcome."""
    value_exprs = {
        name: f"coalesce(live.{name}, exported.{name})" for name in BAR_VALUES
    }
    action_expr = f"""CASE
        WHEN exported IS NULL THEN 'inserted'
        WHEN live IS NULL THEN 'kept'
        WHEN {" AND ".join(f"live.{name} = exported.{name}" for name in BAR_VALUES)} THEN 'confirmed'
        ELSE 'updated'
    END"""
    return with_formulas(
        bar_table(spark, folder).read(), value_exprs | {"action": action_expr}
    ).drop(*_SOURCE_SCHEMAS)
