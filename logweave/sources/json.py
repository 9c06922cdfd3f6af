"""JSON documents: files, columns of text and small in-memory lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.sources.json_schema import infer_json_schema


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON-lines files as a table; the schema is inferred across all files
    unless given.  Lines that are no JSON object land in ``_corrupt_record``."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parse_json_column(spark: SparkSession, df: DataFrame, column: str,
                      schema: T.StructType | str | None = None, alias: str = "doc") -> DataFrame:
    """Parse a column of JSON text into a struct column ``alias``.

    Without a schema, one schema is inferred across every row first (a
    distributed pass over the text), so all rows share the merged shape.
    """
    if schema is None:
        schema = infer_json_schema(spark, df, column)
    return df.withColumn(alias, F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"}))


def from_values(spark: SparkSession, values: Iterable[str], name: str = "value") -> DataFrame:
    """A one-column table from a short list held by the caller (examples, tests)."""
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.StringType())]))


def json_path(text: Column | str, path: str) -> Column:
    """Value at a JSON path: strings unquoted, containers as JSON text."""
    return F.get_json_object(F.col(text) if isinstance(text, str) else text, path)
