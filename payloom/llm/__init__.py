"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Operators that evaluate each text independently are column functions, like Spark's built-ins. They return a single
struct, need no shuffle, produce the same result for duplicate rows, and cannot collide with existing columns. Select
the struct column once, then extract its fields.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
