"""Multi-asset volatility analytics on Apache Spark.

``sources`` reads feeds and manages tables, ``functions`` provides scalar expressions,
``operators`` provides DataFrame transformations, ``ml`` fits models, ``streaming`` updates results
incrementally, and ``plans`` composes them into runnable jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
