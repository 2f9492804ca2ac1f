"""Column expressions (Column -> Column).

All but the reading of page markup are built from Spark's own functions and run inside the JVM.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the jobs that call them, so a cluster needs no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
