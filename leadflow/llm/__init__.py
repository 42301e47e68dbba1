"""Operators that turn a raw text corpus into training data: filtering, exact and
near deduplication, secret detection, language and toxicity models, tokenising,
packing, sharding and exact vector search."""

import sys

from pyspark import cloudpickle

# Functions for tasks travel with their code: executors needn't have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
