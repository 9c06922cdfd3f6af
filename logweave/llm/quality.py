"""Quality scores from a sparse ensemble of rules.

Statistics describe each text.  Small boosted trees are grown over them on a
bounded sample of labelled texts, every path from a root becomes a rule (a
conjunction of comparisons), and a logistic regression with an L1 penalty keeps
the few rules that matter.  Those compile into one Spark expression, so scoring
a corpus needs nothing but its statistics.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ("words", "letters_per_word", "upper_share", "digit_share", "symbol_share", "exclaim_per_word",
              "stop_per_word", "distinct_share", "top_word_share", "words_per_line", "repeated_line_share",
              "ending_symbol_share", "same_as_previous_share")

_UPPER, _LOWER = np.arange(65, 91), np.arange(97, 123)
_DIGITS = np.arange(48, 58)
# ASCII punctuation that running prose rarely uses.
_SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The STATISTICS of one text; all are 0 for a null or empty one."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n = len(words)
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    inked = of[33:].sum()
    letters = of[_UPPER].sum() + of[_LOWER].sum() + of[192:].sum()
    counts = Counter(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    endings = sum(w[-1] in b"#$%&*+/<=>@[\\]^_`{|}~!" for w in words)
    return (float(n), float(inked / n), float(of[_UPPER].sum() / max(letters, 1)), float(of[_DIGITS].sum() / inked),
            float(of[_SYMBOLS].sum() / inked), float(of[33] / n), float((of[46] + of[63]) / n),
            len(counts) / n, counts.most_common(1)[0][1] / n, n / len(lines),
            1 - len(set(lines)) / len(lines), endings / n,
            sum(a == b for a, b in zip(words, words[1:], strict=False)) / n)


def statistics(text: Column) -> Column:
    """The STATISTICS of a text column, as a struct of doubles."""
    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(t.as_py()) for t in texts], float).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(STATISTICS))

    return measure(text)


@dataclass(frozen=True)
class Rule:
    """Comparisons ``(statistic, above, threshold)`` that must all hold, and their weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, x: np.ndarray) -> np.ndarray:
        tests = [(x[:, STATISTICS.index(name)] > t) == above for name, above, t in self.conditions]
        return np.logical_and.reduce(tests)

    def column(self, stats: Column) -> Column:
        return reduce(lambda a, b: a & b, [
            stats[name] > t if above else stats[name] <= t for name, above, t in self.conditions])


@dataclass(frozen=True)
class RuleModel:
    """An intercept and the rules with their weights, in log odds."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, stats: Column) -> Column:
        """The probability of the label 1, from 0 to 1."""
        odds = reduce(lambda a, b: a + b, [
            F.when(r.column(stats), r.weight).otherwise(0.0) for r in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def _grow(x: np.ndarray, bins: np.ndarray, cuts: list[np.ndarray], pull: np.ndarray, curve: np.ndarray,
          rows: np.ndarray, depth: int, path: tuple, found: list, step: np.ndarray, smallest: int) -> None:
    """Split ``rows`` where it lowers the loss most; add each new path to ``found``."""
    total, weight = pull[rows].sum(), curve[rows].sum()
    best = (1e-6, None, None)
    if depth:
        for f, own in enumerate(cuts):
            if not len(own):
                continue
            size = len(own) + 1
            g = np.cumsum(np.bincount(bins[rows, f], pull[rows], size))[:-1]
            h = np.cumsum(np.bincount(bins[rows, f], curve[rows], size))[:-1]
            n = np.cumsum(np.bincount(bins[rows, f], minlength=size))[:-1]
            gain = g ** 2 / (h + 1) + (total - g) ** 2 / (weight - h + 1) - total ** 2 / (weight + 1)
            gain[(n < smallest) | (len(rows) - n < smallest)] = 0
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], f, k)
    if best[1] is None:
        step[rows] = total / (weight + 1)
        return
    _, f, k = best
    above = bins[rows, f] > k
    for side, part in ((True, rows[above]), (False, rows[~above])):
        longer = (*path, (STATISTICS[f], side, float(cuts[f][k])))
        found.append(longer)
        _grow(x, bins, cuts, pull, curve, part, depth - 1, longer, found, step, smallest)


def _tree_paths(x: np.ndarray, y: np.ndarray, trees: int, depth: int, seed: int) -> list[tuple]:
    """The distinct paths of boosted trees, each grown on half of the rows."""
    # Cuts halfway between neighbouring quantiles.
    grid = [np.unique(np.quantile(c, np.linspace(0, 1, 65))) for c in x.T]
    cuts = [(g[1:] + g[:-1]) / 2 for g in grid]
    bins = np.stack([np.searchsorted(own, c, side="left") for own, c in zip(cuts, x.T, strict=True)], axis=1)
    rng, odds, found = np.random.default_rng(seed), np.full(len(y), np.log((y.mean() + 1e-3) / (1.001 - y.mean()))), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        step = np.zeros(len(y))
        rows = np.flatnonzero(rng.random(len(y)) < 0.5)
        _grow(x, bins, cuts, y - p, p * (1 - p), rows, depth, (), found, step, max(5, len(y) // 500))
        odds = odds + 0.3 * step
    return list(dict.fromkeys(found))


def _lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 1500) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty on all but the intercept, by accelerated proximal steps."""
    full = np.hstack([np.ones((len(x), 1)), x])
    length = 4 * len(x) / np.linalg.norm(full, 2) ** 2
    weights = ahead = np.zeros(full.shape[1])
    for k in range(rounds):
        moved = ahead - length * (full.T @ (1 / (1 + np.exp(-np.clip(full @ ahead, -35, 35))) - y)) / len(x)
        new = np.sign(moved) * np.maximum(np.abs(moved) - length * penalty, 0)
        new[0] = moved[0]
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return float(weights[0]), weights[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 5e-4,
              seed: int = 3) -> RuleModel:
    """Fit a rule model to statistics (one row per text) and labels 0 or 1."""
    rules = [Rule(path) for path in _tree_paths(x, y, trees, depth, seed)]
    if not rules:
        return RuleModel(float(np.log((y.mean() + 1e-3) / (1.001 - y.mean()))), ())
    held = np.stack([r.holds(x) for r in rules], axis=1).astype(float)
    intercept, weights = _lasso_logistic(held, y, penalty)
    return RuleModel(intercept, tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, weights, strict=True)
                                      if abs(w) > 1e-6))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", max_rows: int = 8_000) -> RuleModel:
    """Learn from at most ``max_rows`` labelled texts, chosen by a hash of their ids.

    ``labels`` has ``id_col`` and a ``label_col`` of 0 or 1; rows where either is
    null are left out, and so are ids without a text.  Without any labelled
    text, the model has no rules and scores everything 0.5.  Other columns are
    ignored, whatever their names.
    """
    sample = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("labelled"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled", F.lit(11)), "labelled", "label").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    rows = (texts.join(F.broadcast(sample), F.col("id") == F.col("labelled"))
            .select("labelled", "label", statistics(F.col("text")).alias("s"))
            .select("labelled", "label", "s.*").toPandas().sort_values(["labelled", "label"]))
    if rows.empty:
        return RuleModel(0.0, ())
    return fit_rules(rows[list(STATISTICS)].to_numpy(), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """Score every text: ``id_col``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and its ``statistics``.

    One row per input row.  Null and empty texts score by statistics of 0.
    """
    return (docs.select(F.col(id_col), statistics(F.col(text_col)).alias("statistics"))
            .withColumn("score", model.score(F.col("statistics")))
            .select(id_col, "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "statistics"))
