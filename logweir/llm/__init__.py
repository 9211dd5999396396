"""Prepare text corpora for LLM training. The rest of the library does not depend on this."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
