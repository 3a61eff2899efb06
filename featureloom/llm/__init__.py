"""Prepare a text corpus for training language models: identify, deduplicate, clean, score, search and pack it.

Unless documented otherwise, operators read only the `doc_id` and `text` columns, treat null text as an
empty string, and drop rows with a null `doc_id` because the results could not reference them.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
