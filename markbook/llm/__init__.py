"""Prepare text corpora for language-model training: filter, deduplicate, scan, encode and pack.

Operators take documents with at least ``doc_id`` and ``text`` columns. Unless documented
otherwise, they handle edge cases as follows:

- Null text is treated as empty, and long text is never truncated.
- A null ``doc_id`` is a valid ID and sorts last. Rows with the same ID but different text are
  distinct documents. Duplicate rows each produce the same result.
- Empty input produces an empty result with the usual schema.
- Other columns pass through unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
