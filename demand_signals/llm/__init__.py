"""LLM training data preparation for text and embeddings. The rest of the library does not import this package."""

import sys

from pyspark import cloudpickle

# Pickle the executor-side helpers by value with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
