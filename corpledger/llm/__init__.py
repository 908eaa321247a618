"""Preparation of text corpora for training language models.

Operators take a DataFrame of documents with a ``text`` column and, when documents are compared with
each other, an integer ``doc_id``. Unless an operator documents otherwise:

- Null text is treated as empty, and texts are never truncated.
- Each input row produces one output row, and empty input produces an empty result.
- Rows with the same id and text get the same result. Rows that share only an id are different
  documents, and null ids sort last.
- Other columns pass through unchanged, unless an output column of the same name replaces them.
"""

import sys

from pyspark import cloudpickle

# Serialise this code with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
