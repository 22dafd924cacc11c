"""Spark-native analytics for multichannel metal-oxide gas sensor logs.

The library turns landed sensor logs (typed rows or raw CSV text) into
resampled channel series, answers analytical queries over them, profiles
and cleans them, runs time-series diagnostics and backtests one-step
forecasters. Every operator is a ``DataFrame -> DataFrame`` function that
Catalyst plans; numerical kernels that SQL cannot express run inside
Arrow-batched pandas functions on the executors.

Packages:

* ``sensorspark.sources``   landing tables, CSV and text-log scans, sinks
* ``sensorspark.functions`` column expressions (parsing, rules, row-wise stats)
* ``sensorspark.operators`` composable DataFrame operators
* ``sensorspark.plans``     the named jobs built from the operators
* ``sensorspark.streaming`` restartable streaming versions of the landing jobs
* ``sensorspark.kernels``   NumPy kernels run inside Spark tasks
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (the NumPy kernels and their pandas
# wrappers) are shipped by value, so executors need no installed copy of
# this package whatever their working directory.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
