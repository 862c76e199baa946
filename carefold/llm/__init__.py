"""Text preprocessing for language-model training: cleaning, deduplication, mixing and tokenisation.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. They read no
other columns unless documented, and extra columns may have any names. The rest of the library
never imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
