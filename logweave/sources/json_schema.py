"""Schema discovery for JSON text, reported as one row per leaf path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.json import json_value, keep_last_of_repeated
from logweave.session import delete_path, fresh_dir


def infer_json_schema(spark: SparkSession, docs: DataFrame, column: str) -> T.StructType:
    """Infer one schema across all JSON documents in ``column``.

    The JSON reader infers from files, so the documents are staged as text
    below the shared root and read back; inference itself runs on the
    executors (each split infers, the partial schemas are merged).
    Documents that are not JSON objects add ``_corrupt_record``.
    """
    staging = fresh_dir(spark, "json-staging")
    try:
        docs.select(column).write.option("lineSep", "\n").text(staging)
        inferred = (spark.read.option("mode", "PERMISSIVE").option("lineSep", "\n")
                    .json(staging).schema)
    finally:
        delete_path(spark, staging)
    return inferred


# Variant type names as leaf type names; anything else (VARIANT for mixed
# kinds, VOID for only-null members, STRING) reads as "string".
_INTEGRAL = {"BIGINT", "INT", "SMALLINT", "TINYINT"}
_FRACTIONAL = {"DOUBLE", "FLOAT"}


def _variant_leaf(name: str) -> str:
    if name in _INTEGRAL:
        return "bigint"
    if name in _FRACTIONAL:
        return "double"
    if name.startswith("DECIMAL("):
        scale = int(name[name.index(",") + 1:name.index(")")])
        return "bigint" if scale == 0 else "double"
    if name == "BOOLEAN":
        return "boolean"
    return "string"


class _TypeText:
    """Reads the type text of ``schema_of_variant``:
    ``OBJECT<name: type, ...>``, ``ARRAY<type>`` and scalar names."""

    def __init__(self, text: str) -> None:
        self.text, self.i = text, 0

    def _skip(self) -> None:
        while self.i < len(self.text) and self.text[self.i] == " ":
            self.i += 1

    def _expect(self, ch: str) -> None:
        self._skip()
        if self.text[self.i] != ch:
            raise ValueError(f"expected {ch!r} at {self.i} in {self.text!r}")
        self.i += 1

    def _name(self) -> str:
        self._skip()
        if self.text[self.i] == "`":
            out = []
            self.i += 1
            while True:
                ch = self.text[self.i]
                if ch == "`":
                    if self.text[self.i + 1:self.i + 2] == "`":
                        out.append("`")
                        self.i += 2
                        continue
                    self.i += 1
                    return "".join(out)
                out.append(ch)
                self.i += 1
        start = self.i
        while self.text[self.i] not in ":":
            self.i += 1
        return self.text[start:self.i].strip()

    def read(self):
        self._skip()
        if self.text.startswith("OBJECT<", self.i):
            self.i += len("OBJECT<")
            fields = []
            self._skip()
            if self.text[self.i] == ">":
                self.i += 1
                return ("object", fields)
            while True:
                name = self._name()
                self._expect(":")
                fields.append((name, self.read()))
                self._skip()
                if self.text[self.i] == ",":
                    self.i += 1
                    continue
                self._expect(">")
                return ("object", fields)
        if self.text.startswith("ARRAY<", self.i):
            self.i += len("ARRAY<")
            element = self.read()
            self._expect(">")
            return ("array", element)
        start, depth = self.i, 0
        while self.i < len(self.text):
            ch = self.text[self.i]
            if ch == "(":
                depth += 1
            elif ch == ")":
                depth -= 1
            elif depth == 0 and ch in ",>":
                break
            self.i += 1
        return ("leaf", self.text[start:self.i].strip())


def _variant_leaves(node, prefix: str = "") -> list[tuple[str, str]]:
    kind, body = node
    if kind == "object":
        out = []
        for name, child in body:
            out.extend(_variant_leaves(child, f"{prefix}.{name}" if prefix else name))
        return out
    if kind == "array":
        if body == ("leaf", "VOID"):
            # Only ever empty (or null-only) arrays: nothing to describe.
            return [(prefix, "string")]
        return _variant_leaves(body, prefix + "[]")
    return [(prefix, _variant_leaf(body))]


def discover_leaves(docs: DataFrame, column: str, skip_blank: bool = True) -> list[tuple[str, str]]:
    """``(path, type)`` of every leaf across all JSON documents in ``column``.

    One distributed aggregate: each document is parsed to a variant and
    ``schema_of_variant_agg`` merges the shapes, partially per split, so only
    a schema string per split crosses the network.  A document that is not a
    JSON object adds ``_corrupt_record``, unless it is blank and ``skip_blank``
    is set.  Null documents are skipped.  Members repeated inside one object keep the last.
    """
    keep_last_of_repeated(docs.sparkSession)
    text = F.col(column)
    parsed = docs.where(text.isNotNull() & (F.lit(not skip_blank) | text.rlike(r"\S"))).select(
        json_value(text).alias("v"), text.rlike(r"^\s*\{").alias("_brace"))
    is_object = F.col("v").isNotNull() & F.col("_brace")
    row = parsed.agg(F.schema_of_variant_agg(F.when(is_object, F.col("v"))).alias("shape"),
                     F.count_if(~is_object).alias("corrupt")).first()
    leaves = []
    if row.shape is not None and row.shape.startswith("OBJECT"):
        leaves = _variant_leaves(_TypeText(row.shape).read())
    if row.corrupt:
        leaves.append(("_corrupt_record", "string"))
    return leaves


def schema_report(spark: SparkSession, docs: DataFrame, column: str,
                  dataset: str | None = None, skip_blank: bool = True) -> DataFrame:
    """The discovered schema as rows ``([dataset,] path, type)``.

    Only the merged schema (a handful of paths) passes through the driver.
    """
    leaves = discover_leaves(docs, column, skip_blank)
    if dataset is None:
        return spark.createDataFrame(leaves, "path string, type string")
    return spark.createDataFrame([(dataset, p, t) for p, t in leaves],
                                 "dataset string, path string, type string")
