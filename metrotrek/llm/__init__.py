"""Corpus preparation for language model training: filtering, deduplication, mixing and encoding.

Operators take and return DataFrames; ``queries`` applies them to a directory of tables. ``kernels`` contains the
array routines that their tasks run on bounded batches. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
