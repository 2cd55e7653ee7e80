"""Text corpus preparation for language model training: filter, deduplicate, mix, pack, shard.

All operators in this package follow these conventions:

- A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return.
- Added columns overwrite input columns of the same name. All other columns are preserved.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
