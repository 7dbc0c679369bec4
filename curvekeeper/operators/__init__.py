"""Operators from DataFrame to DataFrame.

Functions that run in Python workers travel with the job, so executors need numpy and pandas but
not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
