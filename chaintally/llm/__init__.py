"""Operators that turn a table of documents into training data for language models.

Nothing else in the library imports this package, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
