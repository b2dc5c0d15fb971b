"""Equity factor panels, screening and portfolio selection on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need
# numpy, pandas and pyarrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
