"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. All operators handle edge cases alike:

- null text is treated as empty, and text is never truncated;
- rows with a null id are dropped;
- rows with the same id are deduplicated deterministically;
- empty input produces an empty result with the expected schema;
- extra columns are ignored regardless of name, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
