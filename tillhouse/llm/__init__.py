"""Text corpus preprocessing for language model training.

Each operator is a function over DataFrames; ``queries`` applies them to a directory of tables. The
rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
