"""Operators that prepare large text corpora for training language models.

The functions that run inside tasks travel with the tasks, so executors need numpy and pyarrow but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
