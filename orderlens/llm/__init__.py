"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them with
production settings to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Spark sends the functions of this package to executors with their code, so
# the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
