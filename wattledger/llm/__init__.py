"""Text corpus preparation for language model training: filtering, deduplication, mixing and packaging.

Nothing else in the library depends on this package. Operators that add columns overwrite input columns
with the same names and preserve all others. All operators process texts of any length without
truncation, and return an empty DataFrame with the usual output schema for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
