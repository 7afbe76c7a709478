"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies
them to a folder of tables.

Functions of this package that run inside Spark tasks travel with their code,
so executors need NumPy, pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
