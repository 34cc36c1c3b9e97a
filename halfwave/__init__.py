"""Sample standard normal vectors and apply ReLU to vector tables on Apache Spark."""

import sys

from pyspark import cloudpickle

from halfwave.functions.rectifier import relu
from halfwave.sources.gaussian import gaussian_vectors, rectified_gaussian_vectors

__all__ = ["gaussian_vectors", "rectified_gaussian_vectors", "relu"]

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
