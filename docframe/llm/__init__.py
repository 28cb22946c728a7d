"""Operators for building language-model training data, each on Spark DataFrames.

Functions that run in Python workers are sent to them by value, so the workers need numpy,
pyarrow and the codec libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
