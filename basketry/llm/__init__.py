"""Preparing text corpora for language-model training, as Spark jobs.

Functions that Spark runs in Python tasks travel with the job, so the
executors need Python, numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
