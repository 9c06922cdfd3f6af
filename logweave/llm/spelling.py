"""Grouping the spelling variants of a corpus.

Two words are near if one letter inserted, deleted or replaced turns one into
the other.  Near words are found without comparing words to each other: the
nodes of two tries are numbered, one over all words and one over all words read
backwards, so that a beginning or an ending is a number.  A dictionary holds a
pair of numbers for every place of a word: what lies before and after the
place, with the letter there skipped, or with nothing skipped.  Near words, and
only those, have a pair in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import fold_ascii_case, stored

#: How an entry of the dictionary came about.  Two entries tell of near words if their sum is 2 or more.
WHOLE, REPEATED, SKIPPED = 0, 1, 2
#: Letters whose entries are made at once.
_LETTERS_AT_ONCE = 1 << 20


def letter_runs(text: Column) -> Column:
    """The words of a text: runs of Latin letters, with A-Z lower-cased.  Null for a null text."""
    return F.regexp_extract_all(fold_ascii_case(text), F.lit(r"[a-zÀ-ÿ]+"), 0)


def _mixed(depth: np.ndarray, letter: np.ndarray, seed: int) -> np.ndarray:
    """A number of 64 well-mixed bits for each edge of a trie."""
    x = (depth.astype(np.uint64) << np.uint64(21)) + letter.astype(np.uint64) + np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def _nodes(edges: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of the nodes that each edge leads to: its parent's plus the edge's own."""
    totals = np.cumsum(edges)
    before = np.concatenate([np.zeros(1, np.uint64), totals[ends[:-1] - 1]])
    return totals - np.repeat(before, np.diff(ends, prepend=0))


def _entries(ids: np.ndarray, words: list[str]) -> pa.RecordBatch:
    """The dictionary's entries for some words, none of them empty."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    depth = np.arange(len(letters)) - np.repeat(ends - sizes, sizes)
    until = _nodes(_mixed(depth, letters, 1 << 60), ends)  # what ends with this letter
    height = np.repeat(sizes, sizes) - depth - 1
    onward = _nodes(_mixed(height, letters, 5 << 60)[::-1], np.cumsum(sizes[::-1]))[::-1]  # what starts with it
    first, last = depth == 0, height == 0
    before = np.where(first, np.uint64(0), np.roll(until, 1))
    after = np.where(last, np.uint64(0), np.roll(onward, -1))
    # Skipping either of two equal neighbours leaves the same word; the first one stands for both.
    kind = np.where(~first & (letters == np.roll(letters, 1)), REPEATED, SKIPPED)
    own = np.repeat(ids, sizes)
    columns = [np.concatenate(c) for c in (
        (before, before, until[last]), (after, onward, np.zeros(len(words), np.uint64)), (own, own, ids),
        (kind, np.full(len(letters) + len(words), WHOLE)))]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)), pa.array(columns[2]),
         pa.array(columns[3].astype(np.int32))], ["before", "after", "id", "kind"])


def _dictionary(words: DataFrame) -> DataFrame:
    """Node pairs ``(before, after)`` of every place in the words ``(id, word)``."""
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["id"].to_numpy(), batch["word"].to_pylist()
            turn = np.cumsum([len(t) for t in texts]) // _LETTERS_AT_ONCE
            cuts = np.flatnonzero(np.diff(turn, prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:], strict=False):
                yield _entries(ids[a:b], texts[a:b])

    return words.select("id", "word").mapInArrow(enter, "before long, after long, id long, kind int")


def near_words(words: DataFrame) -> DataFrame:
    """For distinct words ``(id, word, n)``: pairs ``(id, near, near_n)`` of each word and those near it.

    The numbers of nodes are mixed from 64 bits, so that every task numbers
    alike without a shared table.  Words that share a pair by chance are told
    apart by comparing them.
    """
    entries = stored(_dictionary(words), "spelling-dictionary")
    a, b = entries.alias("a"), entries.alias("b")
    met = a.join(b, (F.col("a.before") == F.col("b.before")) & (F.col("a.after") == F.col("b.after"))
                 & (F.col("a.id") != F.col("b.id")) & (F.col("a.kind") + F.col("b.kind") >= SKIPPED))
    met = met.select(F.col("a.id").alias("id"), F.col("b.id").alias("near_id")).distinct()
    one, other = words.select("id", "word"), words.select(F.col("id").alias("near_id"), F.col("word").alias("near"),
                                                          F.col("n").alias("near_n"))
    return met.join(other, "near_id").join(one, "id").where(F.levenshtein("word", "near", 1) == 1).select("id", "near", "near_n")


def _ends(forms: DataFrame) -> DataFrame:
    """Follow links ``(word, form)`` to their ends: ``(word, root)``.  Each round doubles the links followed."""
    found = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = found.select(F.col("word").alias("at"), F.col("root").alias("beyond"))
        longer = stored(found.join(further, F.col("root") == F.col("at"), "left")
                        .select("word", F.coalesce("beyond", "root").alias("root"), F.col("at").isNotNull().alias("moved")),
                        "spelling-roots")
        if longer.where("moved").isEmpty():
            return found
        found = longer.drop("moved")


def group_variants(occurrences: DataFrame, word_col: str = "word", min_letters: int = 5, min_count: int = 3,
                   ratio: int = 2) -> DataFrame:
    """Point rare spellings at the common word that they are near to.

    ``occurrences`` has a row for each time a word occurs; other columns are
    ignored.  Words of fewer than ``min_letters`` letters or ``min_count``
    occurrences are left out, and so are nulls and empty words.  Returns a row
    for each word: ``word``; ``form``, the most common word near it (of equal
    ones the first in code-point order) if that is at least ``ratio`` times as
    common, else null; ``root``, where forms lead in the end, the word itself if
    it has none; its count ``n``; ``n_near``, the number of words near it; and
    ``form_n``, the count of ``form``.  ``ratio`` must be above 1.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    word = F.col(word_col)
    counts = (occurrences.where(F.char_length(word) >= max(min_letters, 1)).groupBy(word.alias("word"))
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    words = stored(counts.withColumn("id", F.monotonically_increasing_id()), "spelling-words")
    best = near_words(words).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    best_n = -F.col("best.minus_n")
    is_form = best_n >= F.col("n") * ratio
    rows = stored(words.join(best, "id", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, best_n).alias("form_n")), "spelling-forms")
    roots = _ends(rows.where(F.col("form").isNotNull())).withColumnRenamed("word", "of")
    return rows.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
