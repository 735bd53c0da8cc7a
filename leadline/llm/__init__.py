"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and empty input returns an empty result with the usual schema;
- a null ID is a valid ID and sorts last;
- rows with the same ID and text are treated as one document, and each row receives that document's result;
- other columns are ignored regardless of name, and filters pass them through unchanged.

Results include ``doc_key`` alongside ``doc_id`` to distinguish different texts that share an ID.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
