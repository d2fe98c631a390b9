"""DuckDB reference SQL for the splitting and scaling queries."""

from collections.abc import Sequence

from barcast.columns import CLASSIFICATION_INPUTS, REGRESSION_INPUTS
from barcast.plans.features_sql import BUILD_FEATURES

_SHUFFLE_ORDER = "ORDER BY md5('42:' || bar_id), bar_id"

_SPLIT_ROWS = f"""
SELECT *, row_number() OVER ({_SHUFFLE_ORDER}) AS shuffle_rank,
    if(shuffle_rank <= ceil(count(*) OVER () / 5), 'test', 'train') AS split
FROM ({BUILD_FEATURES})
"""

RANDOM_SPLIT = (
    f"SELECT bar_id, symbol, timestamp, shuffle_rank, split FROM ({_SPLIT_ROWS})"
)

STRATIFIED_SPLIT = f"""
SELECT bar_id, target_movement, row_number() OVER (PARTITION BY target_movement {_SHUFFLE_ORDER}) AS class_rank,
    if(class_rank <= ceil(count(*) OVER (PARTITION BY target_movement) / 5), 'test', 'train') AS split
FROM ({BUILD_FEATURES})
"""

CROSS_VALIDATION_FOLDS = f"""
SELECT bar_id, target_movement, ntile(5) OVER ({_SHUFFLE_ORDER})::INT AS fold,
    if(split = 'train', ntile(5) OVER (PARTITION BY split {_SHUFFLE_ORDER}), NULL)::INT AS train_fold,
    if(split = 'train', ntile(3) OVER by_class, NULL)::INT AS stratified_fold_3,
    if(split = 'train', ntile(5) OVER by_class, NULL)::INT AS stratified_fold_5
FROM ({_SPLIT_ROWS}) WINDOW by_class AS (PARTITION BY split, target_movement {_SHUFFLE_ORDER})
"""

TIME_SERIES_FOLDS = f"""
WITH ranked AS (
    SELECT bar_id, symbol, timestamp, dense_rank() OVER (ORDER BY timestamp) AS place FROM ({BUILD_FEATURES})
), folded AS (
    SELECT *, max(place) OVER () AS times, unnest([1, 2, 3, 4, 5]) AS fold FROM ranked
)
SELECT fold, bar_id, symbol, timestamp, if(place <= times - (6 - fold) * (times // 6), 'train', 'test') AS split
FROM folded WHERE times >= 6 AND place <= times - (5 - fold) * (times // 6)
"""


def _z_scores(columns: Sequence[str]) -> str:
    def aggregate_train(agg_func: str, column: str) -> str:
        return f"{agg_func}({column}) FILTER (split = 'train') OVER ()"

    z_score_exprs = (
        f"""({column} - {aggregate_train("avg", column)})
            / if({aggregate_train("max", column)} > {aggregate_train("min", column)}, {aggregate_train("stddev_pop", column)}, 1)"""
        for column in columns
    )
    return f"[{', '.join(z_score_exprs)}]"


STANDARD_SCALE = f"""
SELECT bar_id, split, {_z_scores(REGRESSION_INPUTS)} AS regression_scaled,
    {_z_scores(CLASSIFICATION_INPUTS)} AS classification_scaled
FROM ({_SPLIT_ROWS}) QUALIFY count(*) OVER () > 1
"""
