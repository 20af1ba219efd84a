"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and packing.

Document operators take a DataFrame with `doc_id` and `text`, and handle edge cases consistently:

- Null text is treated as empty, and long texts are never truncated.
- `doc_id` may be null or duplicated. Reports have one row per input row, including duplicates.
- Other columns are ignored by reports and passed through by filters, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
