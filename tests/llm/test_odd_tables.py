"""Every operator on tables with clashing column names, without rows, and with repeated rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm import (
    decontamination, exact_dedup, language_id, licenses, mixing, pii, quality, secrets, simhash, suffix_dedup, tables,
)

# Names that operators use within.
CLASHES = ["label", "labelled", "gone", "again", "document_key", "own", "row", "id", "n", "key", "size", "target", "start", "end",
           "digest", "fp", "root", "component_id", "kept", "keep_id", "score", "statistics", "hits", "items", "runs", "copies", "slice",
           "known", "tokens", "word", "position", "item_id", "share", "weight", "fingerprint", "removed", "n_bytes", "first_id"]
# Made-up texts.
TEXTS = [(1, "the red house on the hill " * 9), (2, "das rote Haus am Hang " * 9), (3, "the red house on the hill " * 9), (4, ""), (5, None),
         (None, "nobody knows this one")]


def _quality(docs):
    labels = docs.sparkSession.createDataFrame([(1, 1, 5), (2, 0, 6), (3, 1, 7)], "doc_id long, quality int, label int")
    return quality.score_quality(docs, quality.fit(docs, labels))


def _kept(docs):
    dropped = tables.stored(docs.where("doc_id = 2").select(tables.document_key("doc_id")), "dropped")
    return tables.drop_documents(docs, dropped, "doc_id").select("doc_id", "text")


OPERATORS = {
    "quality": _quality,
    "exact copies": exact_dedup.group_copies,
    "repeated passages": suffix_dedup.remove_repeats,
    "contamination": lambda d: decontamination.find_contamination(
        d, d.sparkSession.createDataFrame([("b", "red house on the hill the red house on the")], "item_id string, text string")),
    "near-duplicates": simhash.near_duplicate_groups,
    "mix": lambda d: mixing.plan_mix(d).select("doc_id", "size", "copies"),
    "secrets": secrets.find_secrets,
    "language": lambda d: d.select("doc_id", language_id.identify(F.col("text"), language_id.fit(d)).alias("found")),
    "licences": lambda d: d.select("doc_id", licenses.find_licenses(F.col("text")).alias("found")),
    "personal data": lambda d: d.select("doc_id", pii.pseudonymise(F.col("text"), "made-up key").alias("found")),
    "dropped": _kept,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_clashes_repeats_and_no_rows(spark, name):
    apply = OPERATORS[name]
    docs = spark.createDataFrame([(i, t, "en" if t and "the" in t else "de", "web") for i, t in TEXTS],
                                 "doc_id long, text string, lang string, source string")
    rows = lambda df: Counter(map(str, apply(df).collect()))
    wide = docs.select("*", *[F.lit("x").alias(c) for c in CLASHES])
    plain = rows(docs)
    if name != "mix":  # its copies are drawn, from sizes that clashes must not replace
        assert sum(plain.values()) == len(TEXTS) - (name == "dropped")
    assert rows(wide) == plain
    assert not rows(docs.where("false"))
    twice = rows(docs.union(docs))
    assert sum(twice.values()) == (len(TEXTS) - 1 if name == "dropped" else 2 * len(TEXTS))


def test_broadcasts_are_bounded_by_rows_and_bytes(spark):
    table = tables.stored(spark.range(50).select("id", F.repeat(F.lit("x"), 100).alias("text")), "to-broadcast")
    hinted = lambda *bounds: "ResolvedHint" in tables.broadcast_up_to(table, *bounds)._jdf.queryExecution().analyzed().toString()
    assert [hinted(50), hinted(49), hinted(50, 10_000), hinted(50, 5_000)] == [True, False, True, False]
    assert tables.broadcast_up_to(table.where("false"), 0).count() == 0
