"""NumPy and Arrow helpers that run inside tasks, each on a bounded piece of the data.

They travel with the tasks that use them, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
