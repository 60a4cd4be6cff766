"""Operators that prepare text corpora for language-model training.

Every operator is a function from DataFrame to DataFrame with parameters for
its column names and thresholds; ``clusterlens.llm.queries`` runs each one
over a folder of Parquet tables. Text is handled a few megabytes at a time in
numpy inside Spark tasks, so memory does not depend on the table's size.

Functions of this package travel to executors by value: a cluster needs numpy
and pyarrow on its workers, not a copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
