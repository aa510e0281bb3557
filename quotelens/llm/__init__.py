"""Operators that turn a text corpus into training data for language models.

Operators read ``doc_id`` and ``text`` from a documents table, or ``vec_id`` and ``embedding`` from
a vectors table. Null text is treated as empty, and an empty input produces an empty result with
the usual schema. Extra input columns may have any name: an operator either drops them or passes
them through, overwriting only those whose names collide with a column it adds.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
