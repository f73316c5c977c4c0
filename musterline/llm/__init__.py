"""LLM training data preparation: filtering, deduplication, mixing and archives."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
