"""Text preprocessing for language model training: cleaning, deduplication, scoring, counting and mixing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
