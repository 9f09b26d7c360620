"""Prepare text corpora for language-model training: filter, deduplicate, mix and encode.

Each operator is a Spark job in its own module. ``kernels`` contains the array routines that tasks
run on one bounded batch at a time. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
