"""Loan-portfolio reporting and questionnaire statistics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
