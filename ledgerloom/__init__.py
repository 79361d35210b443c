"""Ledgerloom turns staff billing sheets into balanced journal-voucher uploads, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
