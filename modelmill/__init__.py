"""Spark jobs for machine learning data pipelines, from raw file ingestion to model validation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run inside tasks are serialized with their closures.
# Executors need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
