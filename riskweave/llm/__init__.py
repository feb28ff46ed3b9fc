"""Operators that prepare training data for language models. Nothing else in the library depends on them.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Columns that an operator adds overwrite
input columns of the same name, and all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
