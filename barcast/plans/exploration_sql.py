"""DuckDB reference SQL for the profiling queries."""

from collections.abc import Sequence

from barcast.columns import BAR_VALUES, DERIVED_COLUMNS, LABELS
from barcast.jobs.exploration import BASIC_COLUMNS, CANDIDATE_COLUMNS, NUMERIC_COLUMNS
from barcast.plans.features_sql import (
    ALL_DERIVED,
    BUILD_FEATURES,
    IS_USABLE,
    USABLE_BARS,
    VALUES,
)

_COLUMN_TYPES = (
    {"bar_id": "bigint", "symbol": "string", "timestamp": "timestamp_ntz"}
    | dict.fromkeys(BAR_VALUES, "double")
    | {"loaded_at": "timestamp_ntz"}
)

TABLE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type, count(*) AS row_count,
        count(*) FILTER ({name} IS NULL {f"OR isnan({name})" if data_type == "double" else ""}) AS missing_count,
        row_count - missing_count AS present_count
    FROM price_bars
    """ for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), start=1))

FEATURE_NULL_COUNTS = f"""
SELECT unnest({list(DERIVED_COLUMNS)}) AS column_name, row_count - unnest(present) AS null_count, row_count
FROM (SELECT count(*) AS row_count, [{", ".join(f"count({name})" for name in DERIVED_COLUMNS)}] AS present FROM ({ALL_DERIVED}))
"""

DUPLICATE_COUNT = f"""
SELECT symbol, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows, row_count - distinct_rows AS duplicate_rows
FROM (SELECT symbol, timestamp, {VALUES}, count(*) AS copies FROM price_bars GROUP BY ALL) GROUP BY symbol
"""

SERIES_CONTINUITY = f"""
WITH counts AS (
    SELECT symbol, count(*) FILTER (usable) AS bars, count(*) FILTER (NOT usable) AS unusable_rows,
        min(timestamp) FILTER (usable) AS first_time, max(timestamp) FILTER (usable) AS last_time,
        bars - count(DISTINCT timestamp) FILTER (usable) AS repeated_times
    FROM (SELECT *, {IS_USABLE} AS usable FROM price_bars WHERE symbol IS NOT NULL) GROUP BY symbol
), steps AS (
    SELECT symbol, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY symbol ORDER BY timestamp) AS step
    FROM (SELECT DISTINCT symbol, timestamp FROM ({USABLE_BARS}))
)
SELECT counts.*, count(*) FILTER (step > 3600000000) AS gaps, max(step) // 1000000 AS longest_step_seconds
FROM counts LEFT JOIN steps USING (symbol) GROUP BY ALL
"""

VOLATILITY_REGIME = f"""
SELECT *, median(vol_1h_next) OVER (PARTITION BY symbol) AS median_range,
    if(vol_1h_next > median_range, 1, 0) AS vol_regime
FROM (
    SELECT bar_id, symbol, timestamp,
        lead(high - low) OVER (PARTITION BY symbol ORDER BY timestamp, bar_id) AS vol_1h_next
    FROM ({USABLE_BARS})
)
"""

EXACT_MEDIAN_RANGE = f"SELECT symbol, median(high - low) AS median_range FROM ({USABLE_BARS}) GROUP BY symbol"

_BIN = "if(lo = hi, 1, least(1 + floor(50 * (x - lo) / nullif(hi - lo, 0)), 50))::INT"


def histogram_sql(
    source_sql: str, value_column: str, key: str, count_alias: str
) -> str:
    """Build SQL for a 50-bin histogram of ``value_column`` per ``key`` in ``source_sql``, with counts in ``count_alias``."""
    return f"""
WITH binned AS (
    SELECT {key}, {value_column} AS x, min(x) OVER whole AS lo, max(x) OVER whole AS hi, {_BIN} AS bin
    FROM ({source_sql}) WHERE {value_column} IS NOT NULL WINDOW whole AS (PARTITION BY {key})
), bins AS (
    SELECT *, unnest(range(1, 51))::INT AS bin FROM (SELECT DISTINCT {key}, lo, hi FROM binned)
)
SELECT {key}, bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_low, lo + bin * (hi - lo) / 50 AS bin_high,
    count(x) AS {count_alias}
FROM bins LEFT JOIN binned USING ({key}, lo, hi, bin) GROUP BY ALL
"""


CLOSE_HISTOGRAM = histogram_sql(USABLE_BARS, "close", "symbol", "bar_count")

PAIRWISE_DENSITY = f"""
WITH binned AS (
    SELECT *, min(x) OVER whole AS lo, max(x) OVER whole AS hi, {_BIN} AS bin
    FROM (
        SELECT bar_id, symbol, unnest(range(4)) AS place, unnest(['close', 'volume', 'high', 'low']) AS name,
            unnest([close, volume, high, low]) AS x
        FROM ({USABLE_BARS})
    ) WINDOW whole AS (PARTITION BY symbol, name)
)
SELECT a.symbol, a.name AS x_column, b.name AS y_column, a.bin AS x_bin, b.bin AS y_bin, count(*) AS bar_count
FROM binned a JOIN binned b ON a.bar_id = b.bar_id AND a.place < b.place GROUP BY ALL
"""


def _correlations_sql(
    source_sql: str, group_prefix: str, **columns_by_alias: Sequence[str]
) -> str:
    (left_alias, left_columns), (right_alias, right_columns) = columns_by_alias.items()
    return f"""
SELECT {group_prefix} {left_alias}, {right_alias}, count(*) AS row_count,
    if(max(a) - min(a) > 1e-9 * max(abs(a)) AND max(b) - min(b) > 1e-9 * max(abs(b)), corr(a, b), NULL) AS correlation
FROM (
    SELECT symbol, {left_alias}, a,
        unnest({list(right_columns)}) AS {right_alias}, unnest([{", ".join(right_columns)}]::DOUBLE[]) AS b
    FROM (SELECT *, unnest({list(left_columns)}) AS {left_alias}, unnest([{", ".join(left_columns)}]::DOUBLE[]) AS a FROM ({source_sql}))
) GROUP BY ALL
"""


SYMBOL_CORRELATIONS = _correlations_sql(
    BUILD_FEATURES, "symbol,", column_a=BASIC_COLUMNS, column_b=BASIC_COLUMNS
)
TARGET_CORRELATION = _correlations_sql(
    BUILD_FEATURES, "symbol,", feature=CANDIDATE_COLUMNS, target=LABELS
)
CORRELATION_MATRIX = _correlations_sql(
    f"SELECT * FROM ({BUILD_FEATURES}) JOIN ({VOLATILITY_REGIME}) USING (bar_id, symbol, timestamp)",
    "",
    column_a=NUMERIC_COLUMNS,
    column_b=NUMERIC_COLUMNS,
)
