"""Data-quality summaries: missing values, duplicates and gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from barcast.functions.candles import IS_VALID_BAR
from barcast.functions.formulas import aggregate
from barcast.operators.series import Series


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null or NaN count, in a single scan."""

    def profile_column(position: int, field: StructField) -> Column:
        value = F.col(field.name)
        is_missing = value.isNull() | (
            value.isNaN()
            if isinstance(field.dataType, DoubleType | FloatType)
            else False
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing).alias("missing_count"),
        )

    column_stats = F.array(
        *(
            profile_column(position, field)
            for position, field in enumerate(df.schema, start=1)
        )
    )
    profile_df = df.agg(column_stats.alias("columns")).select(F.inline("columns"))
    return profile_df.withColumn(
        "present_count", F.col("row_count") - F.col("missing_count")
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per given column with its null count, in a single scan."""
    counts_df = aggregate(
        df, [], {"row_count": "count(*)"} | {name: f"count({name})" for name in columns}
    )
    unpivoted_df = counts_df.unpivot(
        "row_count", list(columns), "column_name", "present"
    )
    return unpivoted_df.select(
        "column_name",
        (F.col("row_count") - F.col("present")).alias("null_count"),
        "row_count",
    )


def duplicate_count(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count duplicate rows per group, comparing on ``columns``. Nulls equal nulls and NaNs equal NaNs."""
    counts_df = df.groupBy(*keys, *columns).count()
    return counts_df.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.col("count") - 1).alias("duplicate_rows"),
    )


def series_continuity(bars: DataFrame, step_seconds: int = 3600) -> DataFrame:
    """Report time gaps, duplicate timestamps and invalid rows for each symbol."""
    # Invalid rows get a null timestamp, which sorts first and so does not affect the intervals between bars.
    timestamps_df = bars.selectExpr(
        "bar_id", "symbol", f"if({IS_VALID_BAR}, timestamp, null) AS timestamp"
    )
    series = Series.arrange(timestamps_df.filter("symbol IS NOT NULL"), before=1)
    intervals_df = series.with_columns(
        {"step": f"timestamp - {series.lag('timestamp')}"}
    ).rows()
    agg_exprs = {
        "bars": "count(timestamp)",
        "unusable_rows": "count_if(timestamp IS NULL)",
        "first_time": "min(timestamp)",
        "last_time": "max(timestamp)",
        "repeated_times": "count_if(step = INTERVAL 0 SECONDS)",
        "gaps": f"count_if(step > INTERVAL {step_seconds} SECONDS)",
        "longest_step_seconds": "bigint(max(step) FILTER (WHERE step > INTERVAL 0 SECONDS))",
    }
    return aggregate(intervals_df, ["symbol"], agg_exprs)
