"""Text corpus preprocessing for language model training.

Operators take DataFrames with the standard column names (`doc_id`, `text`, `source`). Those that
add columns overwrite any input column of the same name and leave all others unchanged.
Nothing else in `unspent` depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
