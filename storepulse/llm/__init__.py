"""Operators that turn a raw text corpus into training data: scoring, deduplication, mixing and packing.

A corpus is a DataFrame with ``doc_id`` and ``text``. Unless noted otherwise, all operators follow these conventions:

- A null text is treated as empty. Texts are never truncated, regardless of length.
- A ``doc_id`` may be null or duplicated. Rows with the same id and different texts are different documents.
- Reports have one row per input row, including duplicate rows, and an empty corpus produces an empty report.
- Reports ignore extra input columns, so those can have any name. Functions that return
  documents preserve all input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
