"""Text corpus preparation for model training: filtering, deduplication, search, mixing and packing.

This package uses shared helpers from the rest of the library, which does not depend on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
