"""Operators that prepare text documents for training language models.

Functions of this package that run in Python workers travel with the job, so executors
need numpy, pandas and the named codecs but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
