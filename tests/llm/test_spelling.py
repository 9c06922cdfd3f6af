"""Spelling variants against all words that one letter can make."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm import spelling


def _near(word, counts, letters):
    """All counted words that one letter turns ``word`` into."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + c + b[k:] for a, b in cuts for c in [*letters, ""] for k in (0, 1)} - {word}
    return [w for w in made if w in counts and abs(len(w) - len(word)) <= 1]


def _brute(occurrences, min_letters=5, min_count=3):
    counts = {w: n for w, n in Counter(w for w in occurrences if w).items() if len(w) >= min_letters and n >= min_count}
    letters = {c for w in counts for c in w}
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in _near(word, counts, letters))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[word] = (form, n, len(near), counts.get(form))
    roots = {}
    for word in rows:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        roots[word] = root
    return {(w, form, roots[w], n, near, form_n) for w, (form, n, near, form_n) in rows.items()}


def _group(spark, occurrences):
    table = spark.createDataFrame([(w, 1, "x") for w in occurrences], "word string, n int, id string").repartition(7)
    rows = [tuple(r) for r in spelling.group_variants(table).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_every_pair_of_a_small_alphabet(spark):
    made = random.Random(4)
    words = ["".join(made.choices("abé", k=made.randint(4, 8))) for _ in range(500)]
    occurrences = [w for w in words for _ in range(made.choice((1, 3, 4, 9, 40)))]
    assert _group(spark, occurrences) == _brute(occurrences)


def test_chains_ties_and_odd_words(spark):
    # Invented words: each of a chain is twice as common as the one before.
    chain = [w for k, w in enumerate(["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb", "bbbbbc"]) for _ in range(3 << k)]
    ties = ["colour"] * 3 + ["colout"] * 6 + ["colouz"] * 6
    odd = [None, "", "abcd", "rare!"] * 2 + ["x" * 3000] * 3 + ["x" * 2999] * 7 + ["x" * 1000 + "y" + "x" * 1999] * 3
    found = _group(spark, chain + ties + odd)
    assert found == _brute(chain + ties + odd)
    assert ("aaaaa", "aaaab", "bbbbbc", 3, 1, 6) in found
    assert ("colour", "colout", "colout", 3, 2, 6) in found


def test_no_words(spark):
    assert _group(spark, []) == set()
    assert _group(spark, ["alone"] * 3) == {("alone", None, "alone", 3, 0, None)}


def test_ratio_must_lead_somewhere(spark):
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame([], "word string"), ratio=1)


def test_letter_runs(spark):
    texts = [("Ça VA, l'Été-2024 ÉCOLE",), ("",), ("12 !",), (None,)]
    rows = spark.createDataFrame(texts, "t string").select(spelling.letter_runs(F.col("t"))).collect()
    assert [r[0] for r in rows] == [["Ça", "va", "l", "Été", "École"], [], [], None]
