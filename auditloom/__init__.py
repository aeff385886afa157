"""Security-log analytics on Apache Spark: audit trails, watchlist alerts and investigations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers used in Python tasks are serialized with the task.
# Executors need the third-party dependencies, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
