"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's Python workers travel with their code, so the
# package has to be installed only where the job starts.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
