"""Read, parse and validate raw CSV bar exports.

Spark's CSV reader applies one column order to all files in a scan and does not expose line numbers. Export headers
vary and rejected lines must be traceable, so each file is read as text and parsed with column expressions.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.cluster.tasks import repartition_if_small
from barcast.columns import BAR_VALUES
from barcast.functions.formulas import aggregate, none_null, with_formulas
from barcast.functions.parsing import (
    from_epoch_millis,
    parse_bar_timestamp,
    parse_decimal,
)
from barcast.sources.tables import SCHEMAS, file_stream_reader

EXPORT_COLUMNS = ("timestamp", *BAR_VALUES)

# Sort order for deduplicating lines for the same bar: the last line is the latest version.
DELIVERY_ORDER = ("delivered_at", "file_id", "line_no")

# Field values that are parsed as null.
NULL_MARKERS = ("", "NaN", "NA", "null")

_IS_ACCEPTED = "(reason IS NULL AND line_no > 1)"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_FIELD_AND_COMMA = r'( *+"(?:[^"]++|"")*+" *+|[^,]*+),'
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_exports(
    spark: SparkSession, path: str, *, streaming: bool = False
) -> DataFrame:
    """Read one row per export, with ``file_id``, ``symbol``, ``delivered_at`` and ``content`` columns.

    A ``.parquet`` path is an archive with those columns. Any other path is a directory of ``<symbol>/<name>.csv`` files
    whose modification time becomes ``delivered_at``. Numeric names are used as ``file_id``; other names are hashed.
    """
    reader = file_stream_reader(spark) if streaming else spark.read
    if path.rstrip("/").endswith(".parquet"):
        return reader.schema(SCHEMAS["bar_files"]).parquet(path)
    files = reader.load(
        path,
        "binaryFile",
        _FILE_SCHEMA,
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    symbol, file_stem = (
        F.regexp_extract("path", r"([^/]+)/([^/]+)\.csv\z", group) for group in (1, 2)
    )
    return files.select(
        F.coalesce(file_stem.try_cast("long"), F.xxhash64(symbol, file_stem)).alias(
            "file_id"
        ),
        symbol.alias("symbol"),
        F.expr(from_epoch_millis("unix_millis(modificationTime)")).alias(
            "delivered_at"
        ),
        F.col("content").cast("string"),
    )


def _split_fields(line: str) -> str:
    quote_aware_split = f"regexp_extract_all({line} || ',', r'{_FIELD_AND_COMMA}', 1)"
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def _unquote_field(field: str) -> str:
    """Build a SQL expression that strips a field's enclosing quotes and surrounding spaces."""
    trimmed = f"trim({field})"
    return f"""if({trimmed} LIKE '"%"', trim(substr({trimmed}, 2, length({trimmed}) - 2)), {trimmed})"""


def _explode_lines(exports: DataFrame) -> DataFrame:
    """Explode each file into its header and non-empty data lines, attaching the column layout from the header."""
    files = with_formulas(exports, {"lines": r"split(coalesce(content, ''), r'\r?\n')"})
    files = with_formulas(
        files, {"header": f"regexp_replace(lines[0], r'{_BYTE_ORDER_MARK}', '')"}
    )
    files = with_formulas(
        files,
        {
            "names": f"transform({_split_fields('header')}, name -> {_unquote_field('name')})"
        },
    )
    matched_columns = f"array_sort(filter(names, name -> name IN {EXPORT_COLUMNS}))"
    layout_exprs = {
        "file_fault": f"""CASE
            WHEN coalesce(content, '') = '' THEN 'empty'
            WHEN {matched_columns} != array_sort(array{EXPORT_COLUMNS}) THEN 'bad_header'
        END""",
        "width": "size(names)",
        "places": f"transform(array{EXPORT_COLUMNS}, name -> int(array_position(names, name)) - 1)",
    }
    lines = with_formulas(files, layout_exprs).selectExpr(
        "file_id",
        "symbol",
        "delivered_at",
        *layout_exprs,
        "posexplode(lines) AS (line_no, text)",
    )
    return with_formulas(lines, {"line_no": "line_no + 1"}).filter(
        "line_no = 1 OR text != ''"
    )


def parse_lines(exports: DataFrame) -> DataFrame:
    """Return one row per header and data line, with typed fields or a rejection ``reason`` and the raw ``text``.

    The header must contain each of the six required columns exactly once, in any order, or the whole file is rejected.
    An empty file is reported as a rejected line 1.
    """

    def is_malformed(name: str) -> str:
        return f"({name} IS NULL AND {name}_text NOT IN {NULL_MARKERS})"

    text_exprs = {
        f"{name}_text": _unquote_field(f"get(fields, places[{index}])")
        for index, name in enumerate(EXPORT_COLUMNS)
    }
    numeric_exprs = {name: parse_decimal(f"{name}_text") for name in BAR_VALUES}
    rejection_reason = f"""CASE
        WHEN file_fault IS NOT NULL OR line_no = 1 THEN file_fault
        WHEN size(fields) != width THEN 'bad_field_count'
        WHEN {is_malformed("timestamp")} THEN 'bad_timestamp'
        WHEN {" OR ".join(map(is_malformed, BAR_VALUES))} THEN 'bad_number'
    END"""
    steps = [
        {"fields": _split_fields("text")},
        text_exprs,
        {"timestamp": parse_bar_timestamp("timestamp_text")} | numeric_exprs,
        {"reason": rejection_reason},
        {"text": "if(reason IS NULL, null, text)"},
    ]
    validated_lines = reduce(
        with_formulas, steps, repartition_if_small(_explode_lines(exports))
    )
    return validated_lines.selectExpr(
        "file_id",
        "line_no",
        "symbol",
        *EXPORT_COLUMNS,
        "delivered_at",
        "reason",
        "text",
    )


def get_accepted_bars(lines: DataFrame) -> DataFrame:
    """Return the data lines accepted by :func:`parse_lines`. Missing fields are null."""
    return lines.filter(_IS_ACCEPTED).drop("reason", "text")


def get_complete_bars(lines: DataFrame) -> DataFrame:
    """Return the accepted data lines in which all six fields are non-null."""
    return get_accepted_bars(lines).filter(none_null(EXPORT_COLUMNS))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected files and lines to quarantine, with their raw text and rejection reason."""
    return lines.filter("reason IS NOT NULL").select(
        "file_id", "symbol", "line_no", "text", "reason"
    )


def summarise_file_validation(lines: DataFrame) -> DataFrame:
    """Summarise each file's validation status, line counts, first rejected line and time range."""
    is_rejected = "line_no > 1 AND reason IS NOT NULL"
    summary_exprs = {
        "status": f"""CASE
            WHEN any(reason = 'empty') THEN 'empty'
            WHEN any(reason = 'bad_header') THEN 'bad_header'
            WHEN any({is_rejected}) THEN 'bad_lines'
            ELSE 'ok'
        END""",
        "data_lines": "count_if(line_no > 1)",
        "rejected_lines": f"count_if({is_rejected})",
        "first_rejected_line": f"min(line_no) FILTER (WHERE {is_rejected})",
        "incomplete_lines": f"count_if({_IS_ACCEPTED} AND NOT {none_null(EXPORT_COLUMNS)})",
        "first_time": f"min(timestamp) FILTER (WHERE {_IS_ACCEPTED})",
        "last_time": f"max(timestamp) FILTER (WHERE {_IS_ACCEPTED})",
    }
    return aggregate(lines, ["file_id", "symbol"], summary_exprs)
