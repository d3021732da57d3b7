"""LLM training data preparation: filter, deduplicate, tokenize and pack a table of documents.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follow these conventions:

- Every row is a document, even if its id is null or duplicated. When documents are ranked, null ids sort last and ties
  on id are broken by content.
- Null text is treated as empty. Text is never truncated, so a task's memory usage scales with its longest text.
- Empty input produces empty output with the usual schema.
- Other columns are never read. An output column overwrites any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the Arrow batch code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
