"""Reading JSON members with their JSON kind intact.

Members are parsed into ``variant`` values, so a number, a quoted number,
a JSON null and a missing member stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import to_long_strict

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def variant_kind(v: Column) -> Column:
    """Type name of a variant value (``BIGINT``, ``STRING``, ``VOID``, ...)."""
    return F.schema_of_variant(v)


def is_json_integer(v: Column) -> Column:
    kind = variant_kind(v)
    return kind.isin(*_INTEGRAL) | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def json_long(v: Column, quoted: bool = False) -> Column:
    """A JSON integer as a long; null for other kinds or out of range.

    With ``quoted``, a string holding a signed decimal integer counts too.
    """
    num = F.when(is_json_integer(v), F.try_variant_get(v, "$", "bigint"))
    if not quoted:
        return num
    text = F.when(variant_kind(v) == "STRING", to_long_strict(F.variant_get(v, "$", "string")))
    return F.coalesce(num, text)


def json_string(v: Column) -> Column:
    """A JSON string's text; null for every other kind."""
    return F.when(variant_kind(v) == "STRING", F.variant_get(v, "$", "string"))


def json_text(v: Column) -> Column:
    """Strings unquoted, other values as JSON text, JSON null as null."""
    return F.when(~F.is_variant_null(v),
                  F.when(variant_kind(v) == "STRING", F.variant_get(v, "$", "string"))
                  .otherwise(v.cast("string")))


def keep_last_of_repeated(spark: SparkSession) -> None:
    """Of members that a JSON object repeats, let the last count.

    Spark's variant reader refuses such objects unless the session says
    otherwise, and it asks when a query runs.  So every function that reads
    variants calls this, and leaves the setting on.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_object(df: DataFrame, text: str, members: str, into: str) -> DataFrame:
    """Add column ``into``: :func:`parse_object` of the column ``text``."""
    keep_last_of_repeated(df.sparkSession)
    return df.withColumn(into, parse_object(F.col(text), members))


def parse_object(text: Column, members: str) -> Column:
    """The named members of a JSON object as a struct; null for any other text.

    The text is read as the only element of an array, so anything before or
    after the object, a second object, or single quotes make it invalid.
    """
    docs = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{members}>>",
                       {"allowSingleQuotes": "false"})
    # A lambda's argument is worked out once, however often it is used.
    return F.get(F.transform(F.array(docs), lambda d: F.when(F.size(d) == 1, d[0])), 0)


def json_value(text: Column) -> Column:
    """A text that is exactly one JSON value as a variant; null for any other text."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<variant>", {"allowSingleQuotes": "false"})
    return F.get(F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, v[0])), 0)


def is_json(text: Column) -> Column:
    """True when the text is exactly one JSON value."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(values) == 1, F.lit(False))


def json_elements(v: Column) -> Column:
    """The elements of a variant that holds a JSON array; null for every other kind."""
    return F.try_variant_get(v, "$", "array<variant>")


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows meeting ``condition``, evaluated once per row.

    A plain filter on a column computed from ``from_json`` is pushed below
    the projection that parses, and every reference to the parsed value
    inside the condition then parses the text again.  Expressing the filter
    as "zero or one copy of the row" (a generator) keeps the condition
    above the parse, so each document is parsed exactly once.
    """
    keep = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.select("*", keep.alias("_keep")).drop("_keep")
