"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, and what it returns
is written as Parquet before the next one reads it.  ``run`` does the whole way
for a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import decontamination, exact_dedup, language_id, mixing, simhash
from logweave.llm.tables import document_key, drop_documents, stored
from logweave.sources.tables import read_table


#: The likelihood that a text's best language needs at least.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts in which no language can be recognised.

    Those are texts without letters, and those in which no language stands out:
    none has MIN_LANGUAGE_SCORE of the likelihood.  A text in two languages
    stays.  The model learns from the documents' own ``lang`` column.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    found = language_id.identify(F.col("text"), model)
    return docs.where((found["lang"] != language_id.UNKNOWN) & (found["score"] >= MIN_LANGUAGE_SCORE))


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts under keys that differ even where ids repeat or are missing."""
    return docs.select(document_key("doc_id").alias("key"), "text")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id."""
    copies = exact_dedup.group_copies(_by_key(docs), id_col="key")
    gone = copies.groupBy("key").agg(F.bool_or("kept").alias("kept")).where(~F.col("kept"))
    return drop_documents(docs, stored(gone.select("key"), "copies-dropped"), "doc_id", one_each=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents linked by similar fingerprints, keep the one with the smallest id."""
    groups = simhash.near_duplicate_groups(_by_key(docs), id_col="key", shingle_words=3, max_bits=3)
    gone = groups.where(F.col("key") != F.col("component_id")).select("key")
    return drop_documents(docs, stored(gone, "near-duplicates-dropped"), "doc_id", one_each=True)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    found = decontamination.find_contamination(_by_key(docs), read_table(spark, tables, "benchmark"), id_col="key")
    gone = found.where(F.size("hits") > 0).select("key")
    return drop_documents(docs, stored(gone, "contaminated-dropped"), "doc_id")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of the mix."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
