"""Text corpus preparation for language model training.

Operators take documents with an integer ``doc_id`` and a ``text`` column. They read no other
columns unless documented, and extra columns may have any name. ``queries`` applies the operators to
the tables in a data directory. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
