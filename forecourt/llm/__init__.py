"""Text preprocessing for language model training: filtering, redaction, deduplication, mixing and sharding.

The operators share these conventions:

- They read the `doc_id` and `text` columns by default and never truncate the text. Null text is treated as empty.
- Annotating operators preserve all input rows and columns. An output column overwrites an input column of the same
  name; no other column names are reserved.
- Spans are zero-based and end-exclusive.
- Reused intermediate results are materialized under spark.checkpoint.dir, so they survive executor loss.

Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it need not be installed on executors. They still need NumPy, PyArrow and tiktoken.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
