"""Operators that turn web pages and documents into training data for language models.

All operators follow these conventions:

- The output has the input columns followed by the operator's result columns. A result column
  replaces an input column of the same name; no other name collisions are possible.
- Rows with the same id and text are treated as one document and get the same result.
- When selecting the first of several documents, they are ordered by id ascending, nulls last.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
