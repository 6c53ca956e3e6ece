"""Text corpus preprocessing for language model training.

The operators take DataFrames with the columns ``doc_id`` and ``text``, or ``page_id``, ``url`` and
``html``. They share the following conventions; individual docstrings describe any others:

- Empty input produces an empty result, and texts are never truncated, regardless of length.
- Null text is treated as empty. A null id is a valid id and sorts last.
- Extra columns may have any name. Reports omit them; functions that return the documents
  themselves preserve them, except where a documented output column replaces one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
