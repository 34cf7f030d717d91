"""Tidegauge: build composite indicators from economic time series and news tone on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# Executors then need NumPy, pandas and PyArrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
