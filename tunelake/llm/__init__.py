"""Operators that turn a corpus of documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
