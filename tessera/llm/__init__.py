"""Operators that prepare text and vectors for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
:mod:`tessera.llm.jobs` applies them to a folder of tables.

The functions that run in Python workers travel with the tasks by value, so the
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
