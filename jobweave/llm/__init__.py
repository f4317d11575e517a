"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, an operator
preserves all input rows and columns and adds its own columns, overwriting any with the same name.
Null text is treated as empty, text is never truncated, duplicate rows get identical results, and
an empty input produces an empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
