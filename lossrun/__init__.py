"""Motor-insurance claims analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the NumPy helpers used in tasks by value, so executors need NumPy, pandas and Arrow but
# not this package. Code that runs in a task must therefore not reference DataFrames or the state
# in ``runtime``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
