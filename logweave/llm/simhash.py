"""Near-duplicates by SimHash.

Every text gets a 64-bit fingerprint, and fingerprints that differ in few bits
are linked.  Candidates come from an embedding: a fingerprint becomes the list
of its bit counts over 32 segments of two bits.  The Manhattan distance between
two such lists never exceeds the number of differing bits, so a grid join over
the lists finds every pair within reach, and a comparison of the fingerprints
themselves decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import stored
from logweave.operators.components import connected_components

_LOW_BITS = np.uint64(0x0101010101010101)
#: The lower bit of each two-bit segment.
_SEGMENTS = 0x5555555555555555


def _majority(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of hashes, a 64-bit number whose bits are set in over half of them.

    ``starts`` has the first index of each run and, last, the total.  Eight
    bits are summed at a time in the eight bytes of a word, over at most 255
    hashes, so that no byte overflows.
    """
    counts = np.diff(starts)
    pieces = np.concatenate([np.arange(a, b, 255) for a, b in zip(starts, starts[1:], strict=False)])
    first_piece = np.concatenate([[0], np.cumsum(-(-counts // 255))[:-1]])
    result = np.zeros(len(counts), np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, pieces)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_piece)
        for byte in range(8):
            is_set = 2 * sums[:, byte] > counts
            result |= is_set.astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def fingerprints(texts: pa.Array, shingle_words: int = 3, seed: int = 42) -> np.ndarray:
    """SimHash of each text over its word shingles, repeats included.

    Words are what lies between ASCII white space, after lower-casing A-Z.  A
    text with fewer words than a shingle is one shingle; one without words,
    or a null, has the fingerprint 0.
    """
    digest = xxhash.xxh64_intdigest
    result = np.zeros(len(texts), np.uint64)
    hashes, starts, filled = [], [0], []
    for i, text in enumerate(texts):
        words = text.as_py().encode().lower().split() if text.is_valid else None
        if not words:
            continue
        if len(words) <= shingle_words:
            own = [digest(b" ".join(words), seed)]
        else:
            own = [digest(b" ".join(s), seed) for s in zip(*(words[k:] for k in range(shingle_words)), strict=False)]
        hashes.append(np.array(own, np.uint64))
        starts.append(starts[-1] + len(own))
        filled.append(i)
    if filled:
        result[filled] = _majority(np.concatenate(hashes), np.array(starts))
    return result


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """The SimHash of a text column as a signed 64-bit number."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle_words, seed).view(np.int64))

    return simhash(text)


def _bit_counts(fp: Column) -> Column:
    """Bit counts of the 32 segments, each written as 00, 01 or 11.

    In this form the Manhattan distance of two lists is the number of bits in
    which they differ.
    """
    next_bit = F.shiftrightunsigned(fp, 1)
    any_set = fp.bitwiseOR(next_bit).bitwiseAND(F.lit(_SEGMENTS))
    both_set = fp.bitwiseAND(next_bit).bitwiseAND(F.lit(_SEGMENTS))
    return any_set.bitwiseOR(F.shiftleft(both_set, 1))


def similar_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(u, v)``, u < v, of distinct fingerprints within ``max_bits`` of each other.

    The list of bit counts is cut into parts, so many that a pair within
    ``max_bits`` is at most one apart in some part.  Each fingerprint lies in
    one grid cell per part and looks into that cell and those one step away.
    """
    parts = max_bits // 2 + 1
    bounds = [2 * (32 * k // parts) for k in range(parts + 1)]
    counted = prints.select("fp", _bit_counts(F.col("fp")).alias("counts"))

    def part(k: int) -> Column:
        width = bounds[k + 1] - bounds[k]
        shifted = F.shiftrightunsigned("counts", bounds[k])
        return shifted if width == 64 else shifted.bitwiseAND(F.lit((1 << width) - 1))

    cells = counted.select("fp", "counts", F.posexplode(F.array(*[part(k) for k in range(parts)])).alias("part", "cell"))
    steps = F.array(F.lit(0), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(max(np.diff(bounds)))])
    looks = cells.select(F.col("fp").alias("v"), F.col("counts").alias("v_counts"), "part", "cell",
                         F.explode(steps).alias("step"))
    looks = looks.select("v", "v_counts", "part", F.col("cell").bitwiseXOR(F.col("step")).alias("cell"))
    # A segment's count is never written as 10.
    looks = looks.where(F.shiftrightunsigned("cell", 1).bitwiseAND(F.bitwise_not("cell"))
                        .bitwiseAND(F.lit(_SEGMENTS)) == 0)
    near = F.bit_count(F.col("counts").bitwiseXOR(F.col("v_counts"))) <= max_bits
    same = F.bit_count(F.col("fp").bitwiseXOR(F.col("v"))) <= max_bits
    # Spark's estimate leaves out the explosion, so it would broadcast dozens of rows for each fingerprint.
    mine, theirs = cells.alias("a"), looks.alias("b").hint("merge")
    return (mine.join(theirs, (F.col("a.part") == F.col("b.part")) & (F.col("a.cell") == F.col("b.cell"))
                      & (F.col("fp") < F.col("v")) & near & same)
            .select(F.col("fp").alias("u"), "v").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row per input row: ``id_col``, ``fp`` (signed 64 bits) and
    ``component_id``, the smallest id in its group.  Equal fingerprints are
    one node of the graph, so copies never multiply into pairs.

    Texts without words, null ones included, share the fingerprint 0, which is
    linked like any other.  Null ids get a group like others do, and count for
    ``component_id`` only where a group has no other.
    """
    if not 0 <= max_bits <= 31:
        raise ValueError("max_bits must be between 0 and 31")
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprint(F.col(text_col), shingle_words, seed).alias("fp")), "simhash-prints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("least")), "simhash-distinct")
    links = stored(similar_fingerprints(distinct, max_bits), "simhash-links")
    roots = connected_components(links).withColumnRenamed("node", "fp")
    rooted = stored(distinct.join(roots, "fp", "left")
                    .select("fp", "least", F.coalesce("root", "fp").alias("root")), "simhash-roots")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(least, "root").select(F.col("fp").alias("of"), "component_id")
    return (prints.join(groups, F.col("fp") == F.col("of"))
            .select(F.col("id").alias(id_col), "fp", "component_id"))
