"""Operators for preparing language-model training data on Spark.

Functions of this package travel to executors by value, so the executors need
their Python libraries but no copy of this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
