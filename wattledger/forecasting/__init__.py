"""Training, backtesting and inference for load models across many series in parallel."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is serialized with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
