"""Operators that prepare a training corpus: archiving, filtering, deduplication, mixing, tokenizing and sharding.

Nothing else in the library depends on this package. Its task functions are pickled by value, so
executors only need NumPy, PyArrow, ``pyahocorasick``, ``regex`` and ``xxhash`` installed.
"""

import sys

from pyspark import cloudpickle

from millrace import errors

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
