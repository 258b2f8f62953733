"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party dependencies installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
