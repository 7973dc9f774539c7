"""PySpark jobs for connection-quality monitoring, streaming, graphs and machine learning."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
