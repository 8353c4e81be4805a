"""Prepare text corpora for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with `doc_id` and `text`. They read only the columns they reference, so
extra columns can have any name. Null text is treated as empty, and each text is always processed in full.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need neither this package nor the tokenizer files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
