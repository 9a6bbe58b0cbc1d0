"""Operators for preparing text corpora: duplicates, secrets, languages, tokens, shards."""

import sys

from pyspark import cloudpickle

# Task functions travel by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
