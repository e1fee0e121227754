"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of DataFrames; ``queries`` binds
them to the tables of a folder.  Python workers get this package's functions
by value, so executors don't need it installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
