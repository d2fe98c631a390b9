"""DuckDB SQL for the forecast evaluation queries."""

from barcast.plans.exploration_sql import histogram_sql
from barcast.plans.features_sql import BUILD_FEATURES, USABLE_BARS

GRADE_FORECASTS = f"""
WITH bases AS (
    SELECT symbol, timestamp, close, lead(timestamp) OVER w AS actual_time,
        lead(open) OVER w AS actual_open, lead(close) OVER w AS actual_close
    FROM ({USABLE_BARS}) WINDOW w AS (PARTITION BY symbol ORDER BY timestamp, bar_id)
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, timestamp) AND actual_time IS NOT NULL
)
SELECT forecast_id, model, symbol, timestamp, actual_time, actual_close,
    if(isfinite(price), actual_close - price, NULL) AS residual, (movement = 1)::INT AS predicted_movement,
    (actual_close > close)::INT AS target_movement, (actual_close > actual_open)::INT AS actual_movement
FROM forecast_log JOIN bases USING (symbol, timestamp)
"""

REGRESSION_METRICS = f"""
SELECT model, symbol, count(*) AS forecasts, avg(abs(residual)) AS mae, avg(residual * residual) AS mse,
    sqrt(mse) AS rmse, if(max(actual_close) > min(actual_close), 1 - mse / var_pop(actual_close), NULL) AS r2
FROM ({GRADE_FORECASTS}) WHERE residual IS NOT NULL GROUP BY model, symbol
"""

DIRECTION_ACCURACY = f"""
SELECT model, symbol, count(*) AS forecasts,
    avg((predicted_movement = target_movement)::INT) AS label_accuracy,
    avg((predicted_movement = actual_movement)::INT) AS replay_accuracy,
    avg((target_movement != actual_movement)::INT) AS disagreement
FROM ({GRADE_FORECASTS}) WHERE predicted_movement IS NOT NULL GROUP BY model, symbol
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model, class::VARCHAR AS label,
        coalesce(avg((target_movement = class)::INT) FILTER (predicted_movement = class), 0) AS "precision",
        coalesce(avg((predicted_movement = class)::INT) FILTER (target_movement = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (target_movement = class) AS support,
        avg((predicted_movement = target_movement)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({GRADE_FORECASTS}) WHERE predicted_movement IS NOT NULL)
    GROUP BY model, class HAVING bool_or(class IN (target_movement, predicted_movement))
)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
"""

RESIDUAL_HISTOGRAM = histogram_sql(GRADE_FORECASTS, "residual", "model", "forecasts")

FORMAT_FORECASTS = r"""
SELECT forecast_id,
    if(isfinite(price), '$' || if(signbit(price), '-', '')
        || ltrim(reverse(regexp_replace(reverse(digits[:-4]), '(\d{3})', '\1,', 'g')), ',') || digits[-3:], NULL
    ) AS price_text,
    CASE WHEN movement = 1 THEN 'Upward' WHEN movement != 1 THEN 'Downward' END AS movement_text
FROM (SELECT *, printf('%.2f', abs(price)) AS digits FROM forecast_log)
"""

BASELINE_BACKTEST = f"""
SELECT model, symbol, count(*) AS forecasts, avg(abs(target_close - price)) AS mae,
    sqrt(avg((target_close - price) ** 2)) AS rmse,
    if(max(target_close) > min(target_close), 1 - rmse ** 2 / var_pop(target_close), NULL) AS r2,
    avg((up::INT = target_movement)::INT) AS accuracy
FROM (
    SELECT symbol, target_close, target_movement, unnest(['mean_reversion', 'persistence']) AS model,
        unnest([ema_10, close]) AS price, unnest([rsi < 50, price_change > 0]) AS up
    FROM ({BUILD_FEATURES})
) GROUP BY model, symbol
"""
