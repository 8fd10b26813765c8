"""Prepare text corpora for language model training: extract, filter, deduplicate and pack.

Python code that runs on executors is pickled by value with each task, so the library does not need
to be installed on the cluster. That code must not reference anything outside this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
