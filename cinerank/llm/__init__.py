"""Operators that prepare text, page and vector tables for training language models.

The Python functions that run on executors travel with each job, so executors
need this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
