"""Text preprocessing for language model training: scoring, filtering, deduplication, mixing and sharding.

The operators take DataFrames and pass unrelated columns through unchanged. An output column replaces any input
column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
