"""DataFrame operators of the catalogue pipeline: extraction, merges, normalisation,
harmonisation, exports and monitoring."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the jobs that call them, so a cluster needs no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
