"""Operators that prepare training text for language models."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel by value, so that executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
