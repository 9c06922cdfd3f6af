"""logweave: app-log, click-stream and key/value change-log analytics on Spark.

The package turns raw collector log lines, message-log dumps, text streams,
JSON documents and key/value command logs into tables, and runs counts,
joins, windows and streaming aggregations over them.  Everything is a
``DataFrame -> DataFrame`` or ``Column -> Column`` function, so the same
code serves batch jobs, SQL and Structured Streaming.

Layout:

* ``logweave.functions``  column expressions (splitting, JSON paths, decoding)
* ``logweave.sources``    readers, writers and catalog helpers
* ``logweave.operators``  table operators grouped by data domain
* ``logweave.streaming``  Structured Streaming jobs and sinks
* ``logweave.plans``      ready-to-run jobs over a folder of tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers travel whole, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
