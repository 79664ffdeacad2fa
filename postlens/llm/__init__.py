"""Operators for language-model training data: search, filtering,
deduplication, mixing and packing of large document tables.

Each module holds one operator; :mod:`postlens.llm.jobs` applies them to a
folder of tables.  Python functions that run on executors travel by value, so
workers need numpy, pandas and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
