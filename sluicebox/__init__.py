"""Data mining on Spark: pay reports, recommenders, itemsets, clustering and stream sketches."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Arrow kernels by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
