"""Text preprocessing for LLM training: scoring, filtering, deduplication, tokenization, packing and export.

Documents are rows with an integer `doc_id` and a `text` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, so duplicate rows and null ids pass through unchanged;
- empty input produces an empty result with the usual schema;
- extra columns are ignored regardless of their names, and filters preserve them.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
