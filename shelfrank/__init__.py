"""Spark jobs that build recommendations from e-commerce view, add-to-cart and purchase events."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the numpy helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
