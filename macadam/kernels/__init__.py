"""NumPy kernels that Spark runs on one size-bounded block of a graph at a time.

Spark partitions the graph into blocks, shuffles data between them and checks for convergence. Kernels
only avoid the shuffles that would otherwise be needed within a block, one per arc along a road.

Kernels import nothing else from the library and are pickled by value with their tasks, so executors
need NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
