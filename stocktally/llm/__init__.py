"""Operators that prepare text for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel whole, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
