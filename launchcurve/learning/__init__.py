"""Model training and scoring. Spark partitions and shuffles the data, and NumPy does the computation in each task."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
