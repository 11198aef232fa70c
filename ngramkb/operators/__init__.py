"""Operators on DataFrames.

Functions of this package that run inside tasks are sent with them, so executors
need numpy and pyarrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
