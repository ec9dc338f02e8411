"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators do not require IDs to be
non-null or unique, and they ignore any other columns, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
