"""Corpus preparation for language-model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text``, plus ``lang`` or ``source`` where noted.
See :mod:`swipelake.llm.documents` for how they handle nulls, duplicates and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
