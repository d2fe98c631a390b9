"""Spark session setup for the command-line interface."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams and iterative training rebuild the same plans, so cache generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "barcast", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library itself works in any session, regardless of time zone."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULTS | (config or {}))
        .getOrCreate()
    )
