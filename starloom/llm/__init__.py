"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents (`doc_id`, `text`) or pages and ignores any extra
columns, regardless of their names. Operators that filter or edit documents pass those columns
through unchanged. Null text is treated as empty, a null id is treated as a regular id, and empty
input produces empty output. `jobs` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value into task closures, so executors do not need them installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
