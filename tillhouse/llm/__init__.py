"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and archives.

Documents are rows with an integer `doc_id` and a `text` column. Operators that return documents preserve all other
columns, but overwrite any that share a name with an output column. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the small NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
