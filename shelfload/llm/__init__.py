"""Operators that prepare a text corpus for training language models.

All operators key documents by an integer `doc_id` (vectors by `vec_id`) and follow these rules:

- Rows with a null ID are dropped. Rows are deduplicated by ID, keeping the lexicographically greatest text.
- Null text is treated as an empty string, and text is never truncated on read.
- Empty input produces an empty result with the usual schema.
- Operators read only the columns they name, so other columns cannot collide with their internal ones.
  Operators that return documents pass the other columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
