"""Operators that prepare text corpora for training language models. See this package's ``README.md`` for usage.

Nothing else in the library depends on this package. Its functions are pickled by value, so executors
need the dependencies of the ``llm`` extra but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
