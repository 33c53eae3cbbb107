"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder's ``documents``
table. Words are runs of characters other than space and the five ASCII control spaces
(tab, line feed, vertical tab, form feed, carriage return).

Functions that run inside Spark's Python workers are sent with the job, so the package needs to be
installed only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
