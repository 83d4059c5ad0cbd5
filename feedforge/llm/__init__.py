"""Preparing text corpora for language-model training: one module per operation.

``feedforge.llm.jobs`` holds ready-to-run jobs over stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors by value, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
