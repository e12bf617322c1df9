"""Preparation of text corpora for training language models.

Every operator takes DataFrames and column names and returns a DataFrame;
beside it stands a job function over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in executors' Python workers travel with the task, so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
