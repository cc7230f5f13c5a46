"""Operators that turn crawled pages and raw documents into a training corpus.

Documents have a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and empty input produces empty output.
- A null ``doc_id`` is a valid id and sorts first.
- Rows with the same ``doc_id`` and ``text`` are one document, and each row receives its result.
- Other columns pass through unread. A column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
