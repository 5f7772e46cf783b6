"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Documents are rows with an integer ``doc_id``
and a ``text`` column. A word is a maximal run of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
