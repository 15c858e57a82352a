"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. It may contain nulls, duplicate rows and
extra columns with arbitrary names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
