"""Helpers that run in Python workers on the executors.

They import nothing else from the library and are pickled by value with each task, so the library
does not need to be installed on the cluster.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
