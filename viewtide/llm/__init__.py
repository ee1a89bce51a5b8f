"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name.
They treat null text as empty and return one row per input row, including duplicates and rows with null IDs. Empty
input gives empty output. Filtering and editing operators (``keep_*``, ``drop_*``, ``cut_*``) return the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
