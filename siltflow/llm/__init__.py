"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Nothing else in the library imports this package. Its operators take a DataFrame with the columns
``doc_id`` and ``text`` and follow these conventions:

* Null text is treated as an empty string, and a null id is passed through like any other id.
* Reports have one row per input row, so duplicate rows produce duplicate results, and empty
  input produces an empty result with the usual schema.
* Invalid UTF-8 is treated as the replacement character, except in byte-level comparisons.
* Other columns are never read, regardless of their names. Filters return them unchanged.
* Texts are processed whole. The only length limit is that each text must fit in a task.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
