"""Whitened embeddings against numpy on whole small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import jobs, whitening


def _brute(vectors, components=4):
    """Rows ``(id, component, n, deviation, whitened, explained)``, straight from the covariance."""
    usable = [(i, [int(np.floor(float(np.float32(c)) * 256)) for c in v]) for i, v in vectors
              if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    distinct = np.array(sorted({tuple(x) for _, x in usable}), dtype=np.int64)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return {(i, k + 1): (n, int(((n * np.array(x) - sums) ** 2).sum()),
                         float((np.array(x) - sums / n) @ axes[:, k] / np.sqrt(values[k])), values[k] / values.sum())
            for i, x in usable for k in range(components)}


def _check(rows, want):
    assert sorted((r.vec_id, r.component) for r in rows) == sorted(want)
    signs = {}
    for r in sorted(rows, key=lambda r: -abs(r.whitened)):
        n, deviation, whitened, explained = want[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        sign = signs.setdefault(r.component, np.sign(r.whitened * whitened))
        assert r.whitened == pytest.approx(sign * whitened, abs=1e-8)
        assert r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9


def test_whole_table_with_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, .5, .4, .3]).astype("float32").tolist()
    rows = [*enumerate(vectors), *((1000 + i, vectors[7]) for i in range(200)),
            (2000, None), (2001, [None, *vectors[0][1:]]), (2002, [float("nan"), *vectors[0][1:]]),
            (2003, [float("-inf"), *vectors[0][1:]])]
    table = spark.createDataFrame([(i, v, 0, "clash") for i, v in rows],
                                  "vec_id long, embedding array<float>, n int, x string").repartition(40)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    _check(jobs.whitened_embeddings(spark, str(tmp_path)).collect(), _brute(rows))


def test_given_table(spark, odd):
    vectors = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").distinct().collect()]
    rows = jobs.whitened_embeddings(spark, odd).distinct().collect()
    assert len({r.vec_id for r in rows}) > 400
    by_id = {}
    for i, v in vectors:
        by_id.setdefault(i, []).append(v)
    once = {i for i, v in by_id.items() if len(v) == 1}
    want = {k: v for k, v in _brute([(n, v) for n, (i, v) in enumerate(vectors)]).items()}
    ids = {n: i for n, (i, v) in enumerate(vectors)}
    _check([r for r in rows if r.vec_id in once], {(ids[n], k): v for (n, k), v in want.items() if ids[n] in once})


def test_tables_without_variance(spark, tmp_path):
    for name, rows in {"empty": [], "nulls": [(1, None)], "one": [(1, [1.0, 2.0]), (2, [1.0, 2.0])]}.items():
        folder = tmp_path / name
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(folder / "embeddings.parquet"))
        assert jobs.whitened_embeddings(spark, str(folder)).collect() == []


def test_flat_directions_are_no_components(spark):
    line = spark.range(50).select(F.array(F.col("id").cast("double"), F.lit(3.0), 2.0 * F.col("id")).alias("embedding"))
    model = whitening.fit(line)
    assert model.axes.shape == (3, 1) and model.explained == pytest.approx([1.0])
    assert np.abs(model.axes[:, 0]) == pytest.approx([1 / 5 ** .5, 0, 2 / 5 ** .5])


def test_vectors_of_another_length_get_nothing(spark):
    rows = [([float(i), float(i * i)],) for i in range(9)] + [([1.0],), ([],)]
    table = spark.createDataFrame(rows, "embedding array<double>")
    model = whitening.fit(table)
    assert model.n == 9
    placed = table.select(F.size("embedding").alias("k"), whitening.whiten(whitening.scaled(F.col("embedding")), model).alias("w"))
    assert {(r.k, r.w is None) for r in placed.collect()} == {(2, False), (1, True), (0, True)}


def test_distances_beyond_64_bits_are_null(spark):
    table = spark.createDataFrame([([2.0 ** 30 * (i % 3), float(i)],) for i in range(9)], "embedding array<double>")
    placed = table.select(whitening.whiten(whitening.scaled(F.col("embedding")), whitening.fit(table))["deviation"].alias("d"))
    found = [r.d for r in placed.collect()]
    assert found == [None if i % 3 != 1 else (9 * 256 * i - 36 * 256) ** 2 for i in range(9)]


def test_rank_one_updates_with_equal_eigenvalues():
    rng = np.random.default_rng(3)
    values, axes = np.array([0.0, 0, 0, 2, 2, 2 + 1e-15, 5, 9]), np.linalg.qr(rng.normal(size=(8, 8)))[0]
    for vector in (rng.normal(size=8), axes[:, 4] * 3, np.zeros(8), axes[:, 0] + axes[:, 7]):
        matrix = axes * values @ axes.T + np.outer(vector, vector)
        values, axes = whitening.add_rank_one(values, axes, vector)
        assert np.allclose(axes * values @ axes.T, matrix, atol=1e-13)
        assert np.allclose(axes.T @ axes, np.eye(8), atol=1e-14)
