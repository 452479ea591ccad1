"""Operators that prepare large text corpora for language-model training.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text`` and, where it
needs them, ``source`` or other named columns), reads only those columns, and
leaves any others alone.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so those need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
