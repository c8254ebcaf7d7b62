"""Prepare text corpora for language model training: extraction, filtering, deduplication, mixing, encoding."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and Arrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
