"""Batch and streaming analytics for the temperature telemetry of incubator fleets."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors need only
# numpy, pandas and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
