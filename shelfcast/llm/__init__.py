"""Text corpus preprocessing for language model training. Nothing else in shelfcast depends on this package.

Operators take and return DataFrames. A documents table has an integer ``doc_id`` column and a ``text`` column.
See ``README.md`` in this directory for what each operator does and how it scales.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
