"""Ready jobs ``(spark, tables) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    decontamination, exact_dedup, language_id, licenses, mixing, pii, quality, secrets, simhash, suffix_dedup, warc, whitening,
)
from logweave.session import fresh_dir
from logweave.sources.tables import read_table


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: which copy of its text stays (the one with the largest id)."""
    return exact_dedup.group_copies(read_table(spark, tables, "documents"), keep="largest")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: the words that a mix weighted by source takes of it."""
    plan = mixing.plan_mix(read_table(spark, tables, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: its SimHash fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: its predicted language, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    model = language_id.fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def _fold(key: Column, folds: int) -> Column:
    """The fold that a row belongs to by its key."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: a quality score, learnt from four fifths of the labels."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels")
    model = quality.fit(docs, labels.where(_fold(F.col("doc_id"), 5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: how much of it lies in passages of benchmark items."""
    found = decontamination.find_contamination(read_table(spark, tables, "documents"),
                                               read_table(spark, tables, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives, read those back, and report each page's record."""
    path = fresh_dir(spark, "warc")
    warc.write_warc(read_table(spark, tables, "pages"), path)
    page = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return warc.read_warc(spark, path).where("last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: the licence notices in it."""
    docs = read_table(spark, tables, "documents")
    notices = docs.select("doc_id", licenses.find_licenses(F.col("text")).alias("notices"))
    return notices.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def pseudonymised_documents(spark: SparkSession, tables: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    Without a secret ``key``, one is made up for this call and forgotten: equal
    values are linked within the result, but nobody can turn it back.
    """
    key = key or token_hex(32)
    docs = read_table(spark, tables, "documents")
    return (docs.select("doc_id", pii.pseudonymise(F.col("text"), key).alias("new"))
            .select("doc_id", F.size("new.found").alias("n_replaced"), "new.text", "new.found"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: how much of it repeats 50 bytes or more of a document with a smaller id."""
    left = suffix_dedup.remove_repeats(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables: str, components: int = 4) -> DataFrame:
    """For every usable embedding: its place along the main components of all of them."""
    vectors = read_table(spark, tables, "embeddings")
    model = whitening.fit(vectors, components=components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    placed = (vectors.select("vec_id", whitening.scaled(F.col("embedding")).alias("x")).where(F.col("x").isNotNull())
              .select("vec_id", whitening.whiten(F.col("x"), model).alias("at"))
              .select("vec_id", "at.deviation", F.posexplode("at.whitened").alias("i", "whitened")))
    return placed.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                         "whitened", F.get(F.lit(model.explained.tolist()), "i").alias("explained"),
                         F.lit(model.identity_error).alias("identity_error"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """For every document: the passwords, keys and tokens in it, as ``kind:start:end``."""
    found = secrets.find_secrets(read_table(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secrets.KINDS if k != secrets.RANDOM],
                        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
