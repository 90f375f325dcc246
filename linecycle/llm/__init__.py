"""Text preparation for language model training: extraction, filtering, deduplication, mixing and formatting.

Nothing else in the library imports this package. Its operators follow these conventions:

- Null text is treated as an empty string. Texts are always processed in full, regardless of length.
- A *word* is a run of characters other than ASCII whitespace, unless an operator states otherwise.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
- Duplicate rows get no special treatment, and empty input produces empty output with the usual schema.
- Results are independent of input order and partitioning, so task retries are safe.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
