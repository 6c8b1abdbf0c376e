"""Operators for preparing language-model training text.

Every module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry the code of this package with them, so it
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
