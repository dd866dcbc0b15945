"""Operators that turn a crawled text corpus into training data.

Each module holds one operator that takes DataFrames and returns DataFrames,
plus a job that applies it to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's Python workers travel with the job, so the
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
