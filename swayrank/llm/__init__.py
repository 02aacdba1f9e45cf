"""Cleaning, deduplicating and mixing text corpora for language-model training.

Spark partitions and shuffles the work, and NumPy kernels handle one bounded chunk at a time.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize kernels by value with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
