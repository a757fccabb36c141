"""Text corpus preparation for language-model training: filtering, deduplication, mixing, output."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task closure, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
