"""Docketry: extract structured data from free-text sentencing records and build the supporting annotated datasets."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
