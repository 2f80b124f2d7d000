"""Executor-side kernels for the corpus operators, each run on a bounded chunk of data partitioned by Spark.

The modules are pickled by value with the tasks that use them, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
