"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents, pages or benchmark
items; ``jobs`` applies them to a folder of tables.  Nothing outside this
package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel whole, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
