"""Text corpus preprocessing for language models: scoring, filtering, deduplication, formatting and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# These operators run NumPy code in tasks. Pickle it by value so executors do not need fundflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
