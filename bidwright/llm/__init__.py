"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. All operators process texts of any length
without truncation and return an empty result for empty input. Those that preserve input columns
overwrite any that share a name with an output column and pass the rest through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
