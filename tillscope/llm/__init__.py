"""Text preprocessing for LLM training: filtering, deduplication, privacy and tokenization.

Documents are rows with `doc_id` and `text` columns. Unless an operator documents otherwise, null
text is treated as empty, text is processed in full, null and duplicate IDs get no special handling,
and each input row produces one output row. Other columns pass through, but are overwritten by any
output column of the same name. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's batch functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
