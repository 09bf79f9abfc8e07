"""Text preparation for language model training: extraction, filtering, deduplication and encoding.

The operators take *documents*: DataFrames with an integer ``doc_id`` column and a ``text`` column.
Reporting operators return their own output columns and ignore any extra input columns. Operators
that filter or transform documents preserve all input columns, regardless of name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

from topicshelf import errors

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
