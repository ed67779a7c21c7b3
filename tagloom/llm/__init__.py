"""Corpus preparation for language model training: filtering, deduplication, tokenization and packing."""

import sys

from pyspark import cloudpickle

# Pickle task functions and fitted models by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
