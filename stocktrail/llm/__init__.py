"""Preparing a text corpus for training language models.

One module per operator; :mod:`stocktrail.llm.jobs` runs each over a folder of stored tables.
Nothing else in the library uses this package. Functions that run inside tasks are shipped to
executors by value, so executors need not have the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
