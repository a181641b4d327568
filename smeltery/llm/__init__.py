"""Operators that prepare a text corpus for training language models.

They deduplicate, filter, decontaminate, tokenize and archive documents. Spark partitions and
shuffles the data; within a task, blocks of texts are processed as NumPy and Arrow arrays.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
