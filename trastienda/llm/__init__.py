"""Operators that turn raw text into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Both are nullable, ids need not be unique,
and other columns may have any name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only numpy, pyarrow and xxhash installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
