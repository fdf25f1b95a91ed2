"""Text corpus preprocessing for language model training.

The operators take *documents*: a DataFrame with ``doc_id``, ``text`` and any other columns. They
all handle edge cases as follows; operator-specific behaviour is described in each docstring.

* Null text is treated as empty. Null or duplicate ``doc_id`` values are passed through.
* Reports return one row per input row, including duplicates, and only the documented columns.
* Filters return all input columns unchanged, regardless of their names.
* Empty input produces an empty result with the usual schema.
* Texts are never truncated, and ties are broken deterministically by value, never by row order.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
