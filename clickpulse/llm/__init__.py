"""Text-corpus operators for preparing language-model training data.

Each module holds one operator with a general interface and, at its end, a job taking
``(spark, data_dir)`` that applies it to a whole table. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
