"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, null text is treated as empty, other columns pass through, and output columns replace
input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
