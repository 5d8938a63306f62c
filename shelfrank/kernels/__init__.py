"""Vectorised kernels that run on Arrow batches inside Spark tasks.

Spark joins, partitions and sorts their input. These modules depend only on NumPy and Arrow and are
pickled by value with each task, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
