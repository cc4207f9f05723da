"""Operators that turn a corpus of documents into training data for language models.

Documents have `doc_id` and `text` columns. Unless documented otherwise, operators return one row
per input row, including duplicates, and preserve all input columns. Result columns replace input
columns of the same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
