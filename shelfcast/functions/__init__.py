"""Column expressions and the three NumPy helpers that run on executors."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
