"""Preparing text corpora for language-model training.

Each module holds one operator on a DataFrame of documents, pages or URLs and
a small ``(spark, data_dir)`` job that applies it to the landed table of that
kind with production parameters.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
