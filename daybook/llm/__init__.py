"""Text and embedding preprocessing for language model training.

Each operator takes DataFrames and returns a DataFrame. ``queries`` applies them to a data
directory. Nothing else in the library imports this subpackage.

Operators that add columns overwrite existing columns with the same names and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
