"""Turn denormalised sales records into a star schema, marts and reports on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
