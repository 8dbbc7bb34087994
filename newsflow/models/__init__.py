"""Models built on article labels, words and per-class frequency sums."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
