"""Statistical models of prices, awards and suppliers. All of them are fitted on the cluster."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
