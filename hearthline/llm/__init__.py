"""Prepare text corpora for language model training: filtering, deduplication, sanitisation, search and packing.

Nothing else in Hearthline depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors need the third-party libraries but not Hearthline itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
