"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Every input row counts as a document, including duplicate rows and null or non-unique IDs.
- Null text is treated as empty, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored. Operators that return the input columns pass them through unchanged,
  but overwrite any that have the same name as an added column.
- Results do not depend on how the input is partitioned or ordered.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
