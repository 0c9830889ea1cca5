"""Training, batch scoring, evaluation and monitoring of binary classifiers on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value the few functions and model classes that run in Python workers,
# so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
