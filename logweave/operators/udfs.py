"""Functions with a SQL body, registered by name for Spark SQL.

Catalyst inlines them, so they run as generated code like any built-in function.
:mod:`logweave.operators.aggregates` registers aggregates written in Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LOG_PAYLOAD_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION log_payload(line STRING)
RETURNS STRING
RETURN CASE WHEN instr(TRIM(TRAILING '|' FROM line), '|') > 0 THEN
  substring_index(substring(TRIM(TRAILING '|' FROM line),
                            instr(TRIM(TRAILING '|' FROM line), '|') + 1), '|', 1)
END
"""


def register_log_payload_function(spark: SparkSession) -> None:
    """Register ``log_payload``: field 2 of a ``|``-split line, trailing empty
    fields dropped, null when there are fewer than two fields."""
    spark.sql(LOG_PAYLOAD_SQL)


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str,
                          body: str) -> None:
    """Register a SQL-bodied temporary function, e.g.
    ``register_sql_function(spark, "day_of", "ms BIGINT", "STRING",
    "date_format(timestamp_millis(ms), 'yyyy-MM-dd')")``.  Catalyst inlines
    the body, so it runs as generated code like any built-in expression."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
