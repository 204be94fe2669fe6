"""Operators that turn a table of documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns. Each operator takes and returns DataFrames;
``queries`` applies them to the tables in a directory. See this package's ``README.md`` for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
