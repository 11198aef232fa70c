"""Operators that turn raw documents into training data for language models.

Each module holds one operator with its general interface, and a thin query
that applies it to a folder of tables.

Functions of this package that run inside tasks are sent with them, so executors
need numpy, pandas and pyarrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
