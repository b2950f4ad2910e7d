"""Prepare text for language-model training: extract, filter, deduplicate, decontaminate, tokenize and shard.

Operators take and return DataFrames. Those that add columns overwrite existing columns of the same name and preserve
all others. `queries` applies the operators to the tables in a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need NumPy, pandas and PyArrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
