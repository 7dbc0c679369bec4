"""Incremental jobs; what runs in Python workers travels with the job."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
