"""Operators that prepare text and embeddings for training language models.

Texts are processed without truncation, and null text is treated as empty unless an operator says otherwise.
A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
Operators read only their documented columns and ignore all others, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
