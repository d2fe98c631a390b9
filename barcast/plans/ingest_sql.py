"""DuckDB SQL for the ingestion queries over CSV exports, polls, trades and incremental loads."""

from barcast.columns import BAR_VALUES
from barcast.plans.features_sql import USABLE_BARS, VALUES, feature_rows_sql

_DECIMAL = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_NULL_MARKERS = "('', 'NaN', 'NA', 'null')"

_VALIDATED_LINES = rf"""
WITH lines AS (
    SELECT file_id, symbol, delivered_at, unnest(texts) AS text, generate_subscripts(texts, 1)::INT AS line_no
    FROM (SELECT *, string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS texts FROM bar_files)
), split AS MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1),
        lambda field: trim(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), ' ')
    ) AS fields
    FROM lines WHERE line_no = 1 OR text != ''
), headers AS (
    SELECT file_id, fields AS names, ['timestamp', 'open', 'high', 'low', 'close', 'volume'] AS wanted,
        list_sort(list_filter(names, lambda name: list_contains(wanted, name))) = list_sort(wanted) AS good_header
    FROM split WHERE line_no = 1
), picked AS (
    SELECT *, list_transform(wanted, lambda name: fields[list_position(names, name)]) AS texts,
        [if(regexp_full_match(x, {_DECIMAL}), try_cast(x AS DOUBLE), NULL) FOR x IN texts[2:]] AS numbers,
        if(regexp_full_match(texts[1], '\d{{4}}:\d\d?:\d\d? \d\d?:\d\d?:\d\d?'),
            try_strptime(texts[1], '%Y:%m:%d %H:%M:%S'), NULL) AS timestamp
    FROM split JOIN headers USING (file_id)
)
SELECT file_id, line_no, symbol, timestamp,
    {", ".join(f"numbers[{index}] AS {name}" for index, name in enumerate(BAR_VALUES, start=1))},
    delivered_at, good_header,
    coalesce(line_no > 1 AND good_header AND len(fields) = len(names)
        AND (timestamp IS NOT NULL OR texts[1] IN {_NULL_MARKERS})
        AND list_bool_and(list_transform(
            texts[2:], lambda x, i: x IN {_NULL_MARKERS} OR coalesce(isfinite(numbers[i]), false)
        )), false) AS accepted,
    timestamp IS NOT NULL AND list_count(numbers) = 5 AS complete
FROM picked
"""

_COMPLETE_LINES = f"SELECT * FROM ({_VALIDATED_LINES}) WHERE accepted AND complete"

DEDUPLICATED_LINES = f"""
SELECT symbol, timestamp, file_id, line_no, {VALUES} FROM ({_COMPLETE_LINES})
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
"""

READ_BAR_FILES = f"SELECT file_id, line_no, symbol, timestamp, {VALUES} FROM ({_VALIDATED_LINES}) WHERE accepted"

VALIDATE_BAR_FILES = f"""
SELECT file_id, files.symbol,
    CASE WHEN coalesce(any_value(content), '') = '' THEN 'empty' WHEN NOT bool_and(good_header) THEN 'bad_header'
        WHEN bool_or(line_no > 1 AND NOT accepted) THEN 'bad_lines' ELSE 'ok' END AS status,
    count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (line_no > 1 AND NOT accepted) AS rejected_lines,
    min(line_no) FILTER (line_no > 1 AND NOT accepted) AS first_rejected_line,
    count(*) FILTER (accepted AND NOT complete) AS incomplete_lines,
    min(timestamp) FILTER (accepted) AS first_time,
    max(timestamp) FILTER (accepted) AS last_time
FROM bar_files files LEFT JOIN ({_VALIDATED_LINES}) USING (file_id) GROUP BY file_id, files.symbol
"""

PREPARE_FEATURES = feature_rows_sql(
    _COMPLETE_LINES,
    "file_id, line_no, symbol, timestamp",
    "timestamp, file_id, line_no",
)

_VALIDATED_POLLS = rf"""
WITH polls AS (
    SELECT poll_id, symbol, fetched_at, payload, count(*) AS deliveries FROM kline_polls GROUP BY ALL
), parsed AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS answer, from_json(answer, '[["VARCHAR"]]') AS klines
    FROM polls
)
SELECT poll_id, symbol, fetched_at, deliveries, klines, CASE
    WHEN payload IS NULL THEN 'missing'
    WHEN answer IS NULL THEN 'bad_json'
    WHEN klines IS NULL OR len(list_filter(klines, lambda kline: len(kline) = 12)) < len(klines) THEN 'bad_shape'
    WHEN len(klines) = 0 THEN 'empty'
    WHEN list_bool_and(list_transform(flatten(klines), lambda x, i: coalesce(CASE
        WHEN x IS NULL OR i % 12 = 0 THEN true
        WHEN i % 12 NOT IN (1, 7, 9) THEN regexp_full_match(x, {_DECIMAL}) AND isfinite(try_cast(x AS DOUBLE))
        WHEN NOT regexp_full_match(x, '[+-]?\d+') THEN false
        WHEN i % 12 = 9 THEN try_cast(x AS BIGINT) IS NOT NULL
        ELSE try_cast(x AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
    END, false))) THEN 'ok'
    ELSE 'bad_value' END AS status
FROM parsed
"""

_KLINES = f"""
SELECT poll_id, position, symbol, fetched_at, epoch_ms(k[1]::BIGINT) AS timestamp,
    k[2]::DOUBLE AS open, k[3]::DOUBLE AS high, k[4]::DOUBLE AS low, k[5]::DOUBLE AS close, k[6]::DOUBLE AS volume,
    epoch_ms(k[7]::BIGINT) AS close_time, k[8]::DOUBLE AS quote_asset_volume, k[9]::BIGINT AS number_of_trades,
    k[10]::DOUBLE AS taker_buy_base_asset_volume, k[11]::DOUBLE AS taker_buy_quote_asset_volume,
    coalesce(close_time < fetched_at, false) AS is_closed, list_count(k[:11]) = 11 AS complete
FROM (
    SELECT poll_id, symbol, fetched_at, unnest(klines) AS k, (generate_subscripts(klines, 1) - 1)::INT AS position
    FROM ({_VALIDATED_POLLS}) WHERE status = 'ok'
)
"""

COMPLETE_KLINES = f"SELECT * FROM ({_KLINES}) WHERE complete"

DECODE_KLINES = f"SELECT * EXCLUDE (complete) FROM ({_KLINES})"

VALIDATE_KLINE_POLLS = f"""
SELECT poll_id, polls.symbol, polls.fetched_at, deliveries, status,
    if(status IN ('ok', 'empty'), count(position), NULL)::INT AS klines,
    if(status IN ('ok', 'empty'), count(*) FILTER (is_closed), NULL)::INT AS closed_klines,
    if(status IN ('ok', 'empty'), count(*) FILTER (NOT complete), NULL)::INT AS incomplete_klines
FROM ({_VALIDATED_POLLS}) polls LEFT JOIN ({_KLINES}) USING (poll_id)
GROUP BY poll_id, polls.symbol, polls.fetched_at, deliveries, status
"""

RESAMPLE_TRADES = """
SELECT symbol, date_trunc('hour', traded_at) AS timestamp,
    first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY traded_at, trade_id) AS close, sum(quantity) AS volume,
    sum(price * quantity) AS quote_asset_volume, count(*) AS number_of_trades,
    coalesce(sum(quantity) FILTER (taker_buy), 0) AS taker_buy_base_asset_volume,
    coalesce(sum(price * quantity) FILTER (taker_buy), 0) AS taker_buy_quote_asset_volume
FROM (SELECT DISTINCT * FROM trade_ticks WHERE isfinite(price) AND isfinite(quantity)) GROUP BY ALL
"""

TRADES_TO_FEATURES = feature_rows_sql(RESAMPLE_TRADES, "symbol, timestamp", "timestamp")

UPSERT_BAR_HISTORY = f"""
SELECT symbol, timestamp, bar_id, {VALUES}, loaded_at FROM ({USABLE_BARS})
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY loaded_at DESC, bar_id DESC) = 1
"""

REFRESH_FEATURE_TABLE = feature_rows_sql(
    UPSERT_BAR_HISTORY, "symbol, timestamp, bar_id"
)

MERGE_LIVE_BARS = f"""
WITH live AS (
    SELECT * FROM ({COMPLETE_KLINES}) WHERE is_closed
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY fetched_at DESC, poll_id DESC, position DESC) = 1
)
SELECT symbol, timestamp, {", ".join(f"coalesce(live.{name}, history.{name}) AS {name}" for name in BAR_VALUES)},
    CASE WHEN file_id IS NULL THEN 'inserted' WHEN poll_id IS NULL THEN 'kept'
        WHEN {" AND ".join(f"live.{name} = history.{name}" for name in BAR_VALUES)} THEN 'confirmed'
        ELSE 'updated' END AS action
FROM ({DEDUPLICATED_LINES}) history FULL JOIN live USING (symbol, timestamp)
"""
