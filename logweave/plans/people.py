"""Jobs over person, profile and score JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.json import is_json
from logweave.operators import aggregates
from logweave.operators import people as ops
from logweave.operators.tables import reduce_pairs_by_key
from logweave.operators.windows import lag_by_key
from logweave.sources.catalog import save_as_new_table
from logweave.sources.json_schema import discover_leaves
from logweave.sources.tables import read_table


def _people(spark: SparkSession, tables: str) -> DataFrame:
    return ops.typed_people(read_table(spark, tables, "person_lines"))


def typed_person_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Person documents as ``(id, name, age)`` with a 32-bit age."""
    return _people(spark, tables)


def count_exact_name(spark: SparkSession, tables: str, value: str = "zhangsan") -> DataFrame:
    """One row: ``value`` and the number of people named exactly ``value``."""
    return ops.count_equal(_people(spark, tables), value)


def count_names_containing(spark: SparkSession, tables: str,
                           needle: str = "zhangsan") -> DataFrame:
    """The SQL user aggregate: ``needle`` and the count of names containing it."""
    return aggregates.count_names_containing(spark, _people(spark, tables), needle)


def conditional_name_fold(spark: SparkSession, tables: str,
                          needle: str = "zhangsan") -> DataFrame:
    """Left fold by id that appends names while the name equals ``needle``."""
    return ops.conditional_fold(_people(spark, tables), needle)


def filter_people_by_name(spark: SparkSession, tables: str, value: str = "zhangsan",
                          mode: str = "contains") -> DataFrame:
    """Person rows whose name contains (or equals) ``value``."""
    return ops.filter_by_name(_people(spark, tables), value, mode)


def person_name_json_path(spark: SparkSession, tables: str, path: str = "$.name") -> DataFrame:
    """The raw document and the value at ``path``, no schema involved."""
    docs = read_table(spark, tables, "person_lines")
    return docs.select("value", F.when(is_json(F.col("value")), F.get_json_object(F.col("value"), path)).alias("name"))


def profile_age_gender(spark: SparkSession, tables: str) -> DataFrame:
    """``infos.age`` and ``infos.gender`` of each profile document."""
    return ops.profiles(read_table(spark, tables, "profile_lines")).drop("id")


def explode_score_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per score element with the four subject marks."""
    return ops.explode_scores(read_table(spark, tables, "score_lines"))


def score_lag_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Exploded score rows with the previous age within the name (default 0)."""
    rows = ops.explode_scores(read_table(spark, tables, "score_lines")).select("name", "age")
    return lag_by_key(rows, ["name"], "age", "prev_age", default=0)


def score_subject_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Element count and mean mark of each subject per age."""
    return ops.subject_averages(ops.explode_scores(read_table(spark, tables, "score_lines")))


def reduce_marks_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Each student's pairs of marks in shuxue and yuwen, reduced to one pair."""
    return reduce_pairs_by_key(ops.explode_scores(read_table(spark, tables, "score_lines")), "name", "shuxue", "yuwen")


JSON_DATASETS = {"person": "person_lines", "profile": "profile_lines", "score": "score_lines"}


def json_lines_schema_report(spark: SparkSession, tables: str) -> DataFrame:
    """Schema inferred across each JSON-lines dataset, one row per leaf path."""
    rows = []
    for dataset, table in JSON_DATASETS.items():
        docs = read_table(spark, tables, table)
        rows += [(dataset, p, t) for p, t in discover_leaves(docs, "value")]
    return spark.createDataFrame(rows, "dataset string, path string, type string")


def people_save_as_table(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Typed person rows persisted as a new managed table and read back.

    Without a name, a fresh one is chosen so repeated runs never collide;
    with a name that already exists, the job fails and writes nothing.
    """
    import uuid
    name = table or f"people_{uuid.uuid4().hex[:10]}"
    return save_as_new_table(_people(spark, tables), name)
