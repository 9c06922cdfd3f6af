"""Ready-to-run jobs.

Each job takes a session and the folder that holds the input tables
(``<folder>/<table>.parquet``), plus its own parameters, and returns the
result as a lazy DataFrame.  Jobs that must write tables write them below
``spark.checkpoint.dir`` and return the table read back.
"""
