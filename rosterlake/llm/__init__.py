"""Operators that prepare text corpora for training language models.

Documents are rows with a `doc_id` (bigint) and a `text`. Operators that add columns overwrite input
columns with the same names and leave all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
