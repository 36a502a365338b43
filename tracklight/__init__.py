"""Batch and streaming analytics for transit vehicle positions, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
