"""Registry of queries by name: every public function in the query modules that takes exactly ``(spark, data_dir)``."""

import inspect

from barcast.plans import (
    browsing,
    datasets,
    direction_models,
    exploration,
    features,
    forecasts,
    grading,
    ingest,
    price_models,
    streams,
)

_DATA_MODULES = (ingest, features, browsing, exploration, grading, streams)
_MODEL_MODULES = (datasets, price_models, direction_models, forecasts)

QUERIES = {
    name: function
    for module in _DATA_MODULES + _MODEL_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
