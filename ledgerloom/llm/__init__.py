"""Operators that prepare text, web pages and vectors for training language models.

Nothing else in the library imports this package. Its functions are shipped to
the Python workers by value, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
