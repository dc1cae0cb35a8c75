"""Hourly electricity load forecasting for multiple time series with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used in Python tasks by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
