"""Price-bar analytics and next-bar forecasting on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
