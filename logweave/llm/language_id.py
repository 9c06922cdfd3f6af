"""Language identification by error-correcting output codes.

Each language has a codeword of +1 and -1.  One binary classifier per position,
over counts of byte n-grams, predicts that position for a text, and the
language whose codeword costs the least total loss wins.  A few classifiers may
err without changing the outcome; a small lead over the runner-up is flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots that n-grams are hashed into.
SLOTS = 4096
UNKNOWN = "und"
#: Up to this many languages, every distinct way to split them gets a classifier.
_ALL_SPLITS = 7

# ASCII letters stay, other ASCII characters become a space.  Bytes above
# belong to letters outside ASCII, for the most part.
_CLEAN = np.array([c if chr(c).isalpha() or c > 127 else 32 for c in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Weights (slots + 1 by classifiers) and codewords (languages by classifiers)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def losses(self, features: np.ndarray) -> np.ndarray:
        """The total logistic loss of each text (row) against each language's codeword."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        return np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(axis=2)


def ngram_features(texts: pa.Array) -> np.ndarray:
    """One unit vector per text, of square roots of the shares of its 2- and 3-byte grams."""
    texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    result = np.zeros((len(texts), SLOTS), np.float32)
    if ends[-1] == ends[0]:
        return result
    letters = _CLEAN[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    pairs = letters[:-1] * np.uint32(256) + letters[1:]
    triples = pairs[:-1] * np.uint32(256) + letters[2:]
    slots = [((grams * np.uint32(2654435761)) >> np.uint32(20)).astype(np.intp)
             for grams in (pairs + np.uint32(1 << 24), triples)]
    for row, (start, end) in enumerate(zip(ends[:-1] - ends[0], ends[1:] - ends[0], strict=True)):
        for size, grams in zip((2, 3), slots, strict=True):
            if end - start >= size:
                result[row] += np.bincount(grams[start:end - size + 1], minlength=SLOTS)
    np.sqrt(result, out=result)
    return result / np.maximum(np.linalg.norm(result, axis=1, keepdims=True), 1e-9)


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """Codewords of +1 and -1 for ``n`` languages, far apart from each other."""
    if n <= _ALL_SPLITS:
        splits = np.arange(1, 2 ** (n - 1)) if n > 1 else np.arange(0)
        return np.array([[-1 if s >> k & 1 else 1 for s in splits] for k in range(n)], float).reshape(n, -1)
    width = 10 * int(np.ceil(np.log2(n)))
    tried = [np.where(np.random.default_rng(seed + k).random((n, width)) < 0.5, -1.0, 1.0) for k in range(50)]
    return min(tried, key=lambda c: np.max(c @ c.T - width * np.eye(n)))


def _fit_bits(features: np.ndarray, targets: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Logistic regressions, one per column of ``targets``, by accelerated gradient descent."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    targets = targets.astype(np.float32)
    weights = np.zeros((x.shape[1], targets.shape[1]), np.float32)
    ahead, step = weights, np.float32(2)
    for k in range(rounds):
        slope = -targets / (1 + np.exp(np.clip(targets * (x @ ahead), -30, 30)))
        new = ahead - step * (x.T @ slope / np.float32(len(x)) + np.float32(decay) * ahead)
        ahead = new + np.float32(k / (k + 3)) * (new - weights)
        weights = new
    return weights


def fit(docs: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 400) -> LanguageModel:
    """Learn from at most about ``per_language`` texts of each language.

    The sample is bounded, and texts are chosen by a hash of their contents, so
    equal input gives an equal model.  Rows with a null or empty text, or a
    null label, are left out; without any, the model knows no language.
    """
    usable = docs.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(
        F.col("label").isNotNull() & (F.length("text") > 0))
    counts = {r.label: r.n for r in usable.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((SLOTS + 1, 0)))
    languages = sorted(counts)
    share = F.element_at(F.create_map(*[x for k, n in counts.items() for x in (
        F.lit(k), F.lit(min(1.0, 1.2 * per_language / n)))]), F.col("label"))
    draw = F.shiftrightunsigned(F.xxhash64("text", F.lit(29)), 11) / F.lit(float(2 ** 53))

    @F.arrow_udf("array<float>")
    def featured(texts: pa.Array) -> pa.Array:
        flat = ngram_features(texts)
        return pa.ListArray.from_arrays(np.arange(0, flat.size + 1, SLOTS, dtype=np.int32), pa.array(flat.ravel()))

    chosen = usable.where(draw < share).select("label", featured("text").alias("x")).toArrow()
    x = chosen["x"].combine_chunks().flatten().to_numpy().reshape(-1, SLOTS)
    labels = np.searchsorted(languages, chosen["label"].to_pylist())
    order = np.lexsort((*x[:, :8].T, labels))
    codes = codewords(len(languages))
    return LanguageModel(languages, codes, _fit_bits(x[order], codes[labels[order]]))


def identify(text: Column, model: LanguageModel, min_lead: float = 0.2) -> Column:
    """Predict the language of a text column.

    Returns a struct: ``lang``, ``score`` (0 to 1, the winner's share of the
    likelihood that the losses give) and ``ambiguous`` (its score leads the
    runner-up's by less than ``min_lead``).  A text that is null or has no
    letter is ``und`` with the score 0, and is not ambiguous.  A model that
    knows no language gives null for every other text.
    """
    languages = np.array(model.languages or [None], object)
    if not model.languages:
        model = LanguageModel([""], np.zeros((1, 0)), model.weights)

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        losses = np.concatenate([model.losses(ngram_features(texts[i:i + 1000])) for i in range(0, len(texts), 1000)]
                                or [np.zeros((0, len(languages)))])
        shares = np.exp(losses.min(axis=1, keepdims=True) - losses)
        shares /= shares.sum(axis=1, keepdims=True)
        ranked = np.sort(np.hstack([np.zeros((len(shares), 1)), shares]), axis=1)
        score = np.where(lettered, ranked[:, -1], 0.0)
        return pa.StructArray.from_arrays([
            pa.array(np.where(lettered, languages[shares.argmax(axis=1)], UNKNOWN), pa.string()), pa.array(score),
            pa.array(lettered & (ranked[:, -1] - ranked[:, -2] < min_lead))], ["lang", "score", "ambiguous"])

    return predict(text)
