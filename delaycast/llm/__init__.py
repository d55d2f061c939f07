"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Text is read whole; a missing text counts as empty.
``queries`` holds one function ``(spark, folder)`` per operator over the ``documents`` table.
"""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with the job: executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
