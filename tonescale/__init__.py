"""Sentiment analytics and binary text classification for large review corpora, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
