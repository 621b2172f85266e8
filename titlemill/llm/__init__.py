"""Text corpus preparation for language-model training: filtering, deduplication, search, mixing and sharding.

Unless documented otherwise, an operator that takes documents returns the input rows with its output columns
added. An input column with the same name as an output column is overwritten; all others pass through, regardless
of name. Empty input produces an empty result. Most operators scan their input more than once, so
the input must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy, PyArrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
