"""A bronze, silver and gold warehouse of software vulnerabilities, built on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
