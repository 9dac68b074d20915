"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing and archives.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
