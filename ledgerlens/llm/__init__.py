"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters, and below it a thin ``(spark, data_dir)`` query over the
stored ``documents`` table.  Nothing outside this subpackage imports it.

Python functions of this subpackage are pickled with their code, so executors
need numpy, pyarrow and the text libraries, but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
