"""Person, profile and score documents (JSON lines in column ``value``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.json import (
    json_long, json_string, json_text, keep_where, variant_kind, with_object,
)
from logweave.sources.text import scan_text


def typed_people(docs: DataFrame, value: str = "value") -> DataFrame:
    """``(id, name, age)`` for each document that is a JSON object.

    ``age`` is a 32-bit integer: a JSON integer or a quoted one; a missing or
    JSON-null age is 0, anything else (fractions, out of range) is null.
    """
    parsed = with_object(docs, value, "id variant, name variant, age variant", "d").select("d")
    parsed = keep_where(parsed, F.col("d").isNotNull())
    age_v = F.col("d.age")
    age = (F.when(age_v.isNull() | F.is_variant_null(age_v), F.lit(0))
           .otherwise(json_long(age_v, quoted=True).try_cast("int")))
    return parsed.select(json_long(F.col("d.id")).alias("id"),
                         json_string(F.col("d.name")).alias("name"),
                         age.cast("int").alias("age"))


def name_matches(name: Column, value: str, mode: str = "contains") -> Column:
    """Case-sensitive ``contains`` or ``equals`` test; a null name never matches."""
    if mode == "contains":
        test = name.contains(F.lit(value))
    elif mode == "equals":
        test = name == F.lit(value)
    else:
        raise ValueError("mode must be 'contains' or 'equals'")
    return F.coalesce(test, F.lit(False))


def count_equal(people: DataFrame, value: str = "zhangsan") -> DataFrame:
    """One row ``(name=value, age=number of rows whose name equals value)``.

    A global sum: each partition adds its own matches and one partial per
    partition is shuffled.
    """
    counted = people.agg(F.count_if(name_matches(F.col("name"), value, "equals")).alias("age"))
    return counted.select(F.lit(value).alias("name"), F.col("age").cast("bigint"))


def filter_by_name(people: DataFrame, value: str = "zhangsan", mode: str = "contains") -> DataFrame:
    return people.where(name_matches(F.col("name"), value, mode))


def conditional_fold(people: DataFrame, needle: str = "zhangsan") -> DataFrame:
    """Left fold by ``id``: while the running name equals ``needle``, append the
    next name and add its age.  Null names count as '' and null ages as 0.

    Once a step appends a non-empty name the running name is longer than
    ``needle`` and never changes again.  So the answer is the first row,
    and, when its name is ``needle``, the following rows up to and including
    the first one with a non-empty name.  Three global aggregates find that
    prefix (the first row, where the prefix stops, what it adds), so no task
    ever holds the whole table in order.  Rows with equal ids are identical
    and each takes a step.
    """
    rows = (people.where(F.col("id").isNotNull())
            .select("id", F.coalesce("name", F.lit("")).alias("name"),
                    F.coalesce("age", F.lit(0)).cast("bigint").alias("age")))
    first_id = rows.agg(F.min("id")).scalar()
    head = rows.where(F.col("id") == first_id).agg(
        F.first("name").alias("name0"), F.first("age").alias("age0"),
        F.count(F.lit(1)).alias("n0"))
    later = rows.where(F.col("id") > first_id)
    stop_id = later.where(F.col("name") != "").agg(F.min("id")).scalar()
    before_stop = later.where(stop_id.isNull() | (F.col("id") < stop_id))
    empty_run_age = before_stop.agg(F.coalesce(F.sum("age"), F.lit(0))).scalar()
    stop_row = rows.where(F.col("id") == stop_id)
    stop_age = stop_row.agg(F.coalesce(F.first("age"), F.lit(0))).scalar()
    stop_name = stop_row.agg(F.coalesce(F.first("name"), F.lit(""))).scalar()

    is_needle = F.col("name0") == F.lit(needle)
    # A repeated first row is its own first step.
    name = (F.when(~is_needle, F.col("name0"))
            .when(F.col("n0") > 1, F.concat(F.col("name0"), F.col("name0")))
            .otherwise(F.concat(F.col("name0"), stop_name)))
    age = (F.when(~is_needle, F.col("age0"))
           .when(F.col("n0") > 1, F.col("age0") * 2)
           .otherwise(F.col("age0") + empty_run_age + stop_age))
    return head.where(F.col("n0") > 0).select(name.alias("name"), age.cast("bigint").alias("age"))


def profiles(docs: DataFrame, value: str = "value") -> DataFrame:
    """``id``, ``infos.age`` (a quoted integer counts) and ``infos.gender`` per object."""
    parsed = with_object(docs, value, "id variant, infos variant", "d").select("d")
    parsed = keep_where(parsed, F.col("d").isNotNull())
    infos = F.col("d.infos")
    age = F.try_variant_get(infos, "$.age", "variant")
    gender = F.try_variant_get(infos, "$.gender", "variant")
    return parsed.select(json_long(F.col("d.id")).alias("id"), json_long(age, quoted=True).alias("age"),
                         json_text(gender).alias("gender"))


SUBJECTS = ["dili", "shuxue", "yingyu", "yuwen"]


def explode_scores(docs: DataFrame, value: str = "value") -> DataFrame:
    """One row per element of ``scores``: name, age, position and four marks."""
    parsed = with_object(docs, value, "name variant, age variant, scores variant", "d").select("d")
    parsed = keep_where(parsed, F.col("d").isNotNull())
    scores = F.col("d.scores")
    elements = F.when(variant_kind(scores).startswith("ARRAY"),
                      F.try_variant_get(scores, "$", "array<variant>"))
    exploded = parsed.select(
        json_string(F.col("d.name")).alias("name"),
        json_long(F.col("d.age")).alias("age"),
        F.posexplode(elements).alias("pos", "el"))
    marks = [json_long(F.try_variant_get(F.col("el"), f"$.{s}", "variant"), quoted=True).alias(s)
             for s in SUBJECTS]
    return exploded.select("name", "age", F.col("pos").cast("int"), *marks)


def subject_averages(rows: DataFrame) -> DataFrame:
    """Element count and mean of each subject's non-null marks per age."""
    return rows.groupBy("age").agg(F.count(F.lit(1)).alias("elements"),
                                   *[F.avg(s).alias(f"avg_{s}") for s in SUBJECTS])


def join_profile_files(spark: SparkSession, people_path: str, profiles_path: str) -> DataFrame:
    """Join JSON-lines files of people and of profiles by id, in SQL.

    Repeated rows count once.  A person without a profile has null
    ``profile_age`` and ``gender``; one with several has a row for each.
    """
    typed_people(scan_text(spark, people_path)).distinct().createOrReplaceTempView("people")
    profiles(scan_text(spark, profiles_path)).distinct().createOrReplaceTempView("profiles")
    return spark.sql("""
        SELECT people.id, people.name, people.age, profiles.age AS profile_age, profiles.gender
        FROM people LEFT JOIN profiles ON people.id = profiles.id""")
