"""Operators that prepare a text corpus for training language models.

Nothing else in feedtone imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so that executors do not need feedtone installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
