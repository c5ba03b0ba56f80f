"""Prepare a text corpus for language model training: extract, filter, deduplicate, mix, shard.

The operators take and return DataFrames; :mod:`tallyworks.llm.queries` applies each of them to the
tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
