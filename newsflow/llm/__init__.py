"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and sharding.

The rest of the library doesn't depend on this package. See README.md in this folder for an overview of the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
