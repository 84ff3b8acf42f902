"""Preparation of text corpora for language-model training.

Each module holds one operator: functions from DataFrames (plus column names and parameters)
to DataFrames. ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with each task by value, so executors need
# NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
