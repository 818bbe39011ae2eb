"""Operators that turn raw text into training data for language models.

All operators handle edge cases the same way:

* ``doc_id`` identifies a document (``page_id`` a page). Rows with a null id are dropped, and rows that share an id
  are deduplicated, keeping the row whose text sorts last.
* Null text is treated as empty. Texts are never truncated, regardless of length.
* Other columns are ignored, whatever their names and values; functions that filter documents pass them through.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
