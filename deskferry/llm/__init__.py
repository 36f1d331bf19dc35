"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy kernels by value, so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
