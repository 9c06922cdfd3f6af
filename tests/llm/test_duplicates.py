"""Exact copies, near-duplicates and repeated passages against brute force."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from logweave.llm import exact_dedup, simhash, suffix_array, suffix_dedup
from logweave.operators.components import connected_components
from logweave.sources.tables import stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, slice string, row long, id int"


def _words(rng, n):
    return " ".join(rng.choice(["red", "Green", "blau", "été", "x", "stone", "river"]) + str(rng.randrange(40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, shared passages, nulls and repeated rows."""
    rng = random.Random(4)
    texts = [_words(rng, rng.randrange(1, 120)) for _ in range(40)]
    passage = _words(rng, 30)
    texts += [t.upper() for t in texts[:6]] + texts[:10] + [f"{t}\n{passage} {t[:9]}" for t in texts[10:20]]
    texts += ["", "", None, " \t\n", "É", "é", "long " * 30_000, "ab" * 300]
    out = [(k * 7 % 1000, t, "clash", 1, 2) for k, t in enumerate(texts)]
    return [*out, out[3], (None, texts[0], None, None, None), (None, "only here", None, None, None)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(spark, rows, keep):
    got = exact_dedup.group_copies(spark.createDataFrame(rows, SCHEMA), keep=keep, slices=3).collect()
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    want = {}
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        best = (min if keep == "smallest" else max)(known, default=None)
        want[hashlib.sha256(text.encode()).hexdigest()] = (best, len(ids))
    assert len(got) == len(rows)
    assert {(r.text_sha256, r.keep_id, r.group_size) for r in got} == {(h, *w) for h, w in want.items()}
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted(want)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_fingerprints(rows):
    texts = [r[1] for r in rows]
    for text, got in zip(texts, simhash.fingerprints(pa.array(texts)), strict=True):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        assert int(got) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_similar_fingerprints_misses_none(spark, max_bits):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 12, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, n, replace=False))) for b in base for n in range(7)]
    prints = np.unique(np.concatenate([base, near, np.array([0, 1, 2 ** 64 - 1], np.uint64)])).view(np.int64)
    pairs = simhash.similar_fingerprints(spark.createDataFrame([(int(p),) for p in prints], "fp long"), max_bits)
    want = {(int(a), int(b)) for a in prints for b in prints
            if a < b and ((int(a) ^ int(b)) & (2 ** 64 - 1)).bit_count() <= max_bits}
    assert {tuple(r) for r in pairs.collect()} == want


def test_similar_fingerprints_are_not_broadcast(spark):
    """A fingerprint looks into dozens of cells, so even a small table becomes a large one."""
    prints = stored(spark.range(1000).select(F.xxhash64("id").alias("fp")), "test-prints")
    assert "Broadcast" not in simhash.similar_fingerprints(prints, 3)._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups(spark, rows):
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    prints = sorted({r.fp for r in got})
    groups = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for p in groups[b]:
                    groups[p] = groups[a]
    for r in got:
        ids = [x.doc_id for x in got if x.fp in groups[r.fp] and x.doc_id is not None]
        assert r.component_id == min(ids, default=None)


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 101), (7, 7), (200, 200), (101, 100), (None, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{k: 0 for k in range(61)}, 100: 100, 101: 100, 200: 200}


def test_suffix_array_orders_and_groups():
    rng = np.random.default_rng(0)
    for trial in range(150):
        text = rng.integers(97, 98 + trial % 4, rng.integers(1, 90)).astype(np.uint8)
        if trial % 3 == 0:
            text = np.tile(text[:9], 6)
        raw, depth = text.tobytes(), 1 + trial % 19
        order = suffix_array.suffix_array(text, depth)
        assert sorted(order) == list(range(len(raw)))
        prefixes = [raw[k:k + depth] for k in order]
        assert prefixes == sorted(prefixes)
        groups = suffix_array.repeat_groups(text, depth)
        pairs = {(raw[k:k + depth], groups[k]) for k in range(len(raw) - depth + 1)}
        assert len(pairs) == len({p for p, _ in pairs}) == len({g for _, g in pairs})


def _without_repeats(rows, length):
    """For each row, its bytes and whether each of them goes."""
    first, texts = {}, [((2 ** 63 - 1 if i is None else i), (t or "").encode()) for i, t, *_ in rows]
    for i, data in texts:
        for k in range(len(data) - length + 1):
            first[data[k:k + length]] = min(i, first.get(data[k:k + length], i))
    for i, data in texts:
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first[data[k:k + length]] < i:
                gone[k:k + length] = b"\1" * length
        yield data, gone


@pytest.mark.parametrize("piece,fanout,crowded", [
    (1000, 2000, suffix_dedup.CROWDED), (suffix_dedup.PIECE_BYTES, 2000, 3), (suffix_dedup.PIECE_BYTES, 3, 30)])
def test_repeated_passages(spark, rows, monkeypatch, piece, fanout, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    monkeypatch.setattr(suffix_dedup, "LOOKED_AT", 1)
    monkeypatch.setattr(suffix_dedup, "PIECE_BYTES", piece)
    monkeypatch.setattr(suffix_dedup, "MAX_FANOUT", fanout)
    monkeypatch.setattr(suffix_dedup, "SPLIT_BYTES", 9000)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 20_000)
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA), length=50).collect()
    want = sorted((str(r[0]), bytes(c for c, g in zip(data, gone, strict=True) if not g), sum(gone),
                   sum(1 for x in bytes(gone).split(b"\0") if x))
                  for r, (data, gone) in zip(rows, _without_repeats(rows, 50), strict=True))
    assert sorted((str(r.doc_id), bytes(r.kept), sum(x.end - x.start for x in r.removed), len(r.removed))
                  for r in got) == want


def test_a_shared_footer_fills_no_shard(spark, monkeypatch):
    """However many documents end alike, no gram has more segments than allowed."""
    monkeypatch.setattr(suffix_dedup, "CROWDED", 100)
    monkeypatch.setattr(suffix_dedup, "LOOKED_AT", 1)
    rng, most = random.Random(1), {}
    footer = "All rights reserved. No part of this page may be copied, stored or sent on without written consent."
    for n in (200, 400, 800):
        heads = [rng.randbytes(60).hex() for _ in range(n)]
        docs = [(k, k, f"{head} {footer}".encode()) for k, head in enumerate(heads)]
        # By chance, some of what comes before the footer is shared as well.
        alike = lambda k: next(size for size in range(120) if not any(h.endswith(heads[k][119 - size:]) for h in heads[:k]))
        texts = spark.createDataFrame(docs, "id long, row long, text binary")
        crowded = suffix_dedup._crowded_grams(texts, 50)
        batch = pa.RecordBatch.from_pylist([dict(zip(("id", "row", "text"), d, strict=True)) for d in docs])
        packed = pa.Table.from_batches(suffix_dedup._segments(iter([batch]), 50, 5, crowded))
        grams = np.concatenate([suffix_dedup._unpack(zstandard.decompress(s.as_py()))["gram"] for s in packed["segments"]])
        most[n] = np.unique(grams, return_counts=True)[1].max()
        runs = suffix_dedup.repeated_runs(texts, 50, 5).groupBy("id").agg(F.min("start"), F.max("end")).collect()
        assert {tuple(r) for r in runs} == {(k, 120 - alike(k), 121 + len(footer)) for k in range(1, n)}
    assert max(most.values()) <= 100


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.group_copies(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_a_shard_holds_only_what_may_repeat():
    """Made-up documents of 1 MB each, of which the first two share their first segment and no other."""
    tables = np.zeros((40, 1000), suffix_dedup._SEGMENT)
    tables["gram"] = np.arange(1, 40_001).reshape(40, 1000)
    tables["gram"][:2, 0] = 0
    tables["id"] = tables["row"] = np.arange(40)[:, None]
    tables["start"], tables["size"] = np.arange(1000) * 1000, 1000
    shared = np.random.default_rng(0).bytes(1000)
    tracemalloc.start()
    try:
        runs = suffix_dedup._repeated([*tables], (shared + bytes(999_000) for _ in tables), 50)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert runs.tolist() == [[1, 1, 0, 1000]]
    assert peak < 20_000_000
