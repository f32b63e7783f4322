"""Preprocess loan applications, train a loan default model and score new batches on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
