"""Find fake viewers on live video streams with Spark, and report the real audience."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
