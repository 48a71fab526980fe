"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside the tasks that use them, so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
