"""Tidecast: ingest, forecast and monitor many time series on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few numpy routines that run on executors are serialized with each task.
# Executors then need only numpy and pyarrow, not a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
