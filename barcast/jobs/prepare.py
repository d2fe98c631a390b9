"""Convert raw CSV exports into the saved feature table or into input bars for other jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.cluster.scratch import materialize, scratch_scope
from barcast.cluster.skew import join_summary
from barcast.columns import BAR_VALUES, EXPORT_LINE_KEY
from barcast.jobs.intake import take_in_exports
from barcast.operators.features import build_features
from barcast.operators.series import INDEX, number_rows
from barcast.sources.exports import get_accepted_bars, get_complete_bars, read_exports
from barcast.sources.feature_files import read_features, write_features


@scratch_scope()
def prepare_features(
    spark: SparkSession, input_dir: str, output_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Build features from all exports, overwrite ``<output_dir>/features`` and return the saved table.

    A symbol's series spans all of its files, and lines with duplicate timestamps remain separate rows.
    """
    bars = get_complete_bars(
        take_in_exports(read_exports(spark, input_dir), output_dir)
    ).drop("delivered_at")
    write_features(
        build_features(bars, order=("timestamp", "file_id", "line_no")),
        output_dir,
        file_format,
    )
    return read_features(spark, output_dir)


def read_exported_bars(spark: SparkSession, input_dir: str, folder: str) -> DataFrame:
    """Read CSV exports as raw bars with their source file and line. Rejected lines are quarantined in ``folder``.

    ``bar_id`` combines the file's rank and the line number, so it is unique and preserves source order regardless of
    how the files are read.
    """
    accepted_bars = get_accepted_bars(
        take_in_exports(read_exports(spark, input_dir), folder)
    )
    file_ids = materialize(
        accepted_bars.select(F.lit(0).alias("all"), "file_id").distinct()
    )
    indexed_bars = join_summary(
        accepted_bars,
        number_rows(file_ids, "all", ["file_id"]).select("file_id", INDEX),
        "file_id",
    )
    bar_id_expr = f"shiftleft({INDEX}, 31) + line_no AS bar_id"
    return indexed_bars.selectExpr(
        bar_id_expr,
        "symbol",
        "timestamp",
        *BAR_VALUES,
        "delivered_at AS loaded_at",
        *EXPORT_LINE_KEY,
    )
