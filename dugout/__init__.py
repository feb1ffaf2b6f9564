"""Fantasy-football analytics on Spark: feed ingestion, forecasting and exact squad optimisation."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
