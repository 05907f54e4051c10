"""Business-document intake on Apache Spark: images, scanned tables, posts, mail and client data."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize helpers by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
