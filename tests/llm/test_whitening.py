from __future__ import annotations

import numpy as np

from geotally.llm.whitening import Spectrum, rank_one, whiten_embeddings


def test_rank_one_updates_keep_an_exact_decomposition():
    draw, size = np.random.default_rng(3), 12
    values, vectors, matrix = np.zeros(size), np.eye(size), np.zeros((size, size))
    for step in range(120):
        v = np.eye(size)[step % size] if step % 5 == 0 else draw.normal(size=size) * draw.choice([1e-4, 1.0, 100.0])
        values, vectors = rank_one(values, vectors, v)
        matrix += np.outer(v, v)
        assert np.allclose(vectors * values @ vectors.T, matrix, rtol=0, atol=1e-12 * np.abs(matrix).max())
        assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12) and (np.diff(values) >= 0).all()


def test_merged_spectra_equal_one_of_all_rows():
    x = np.random.default_rng(5).integers(-90, 90, (500, 6)) + 1_000_000
    parts = [Spectrum.empty(6) for _ in range(3)]
    for k, rows in enumerate(np.split(x, [7, 300])):
        parts[k].add_rows(rows)
    parts[0].merge(parts[1])
    parts[0].merge(parts[2])
    whole = parts[0]
    assert whole.n == 500 and (whole.sums == x.sum(axis=0)).all()
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, np.cov(x.T, bias=True) * 500)


def test_whitened_vectors_match_a_direct_decomposition(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(300, 20)) @ draw.normal(size=(20, 20))
    x[100:180] = x[0]
    odd = [(900, None), (901, []), (902, [None] * 20), (903, [float("nan")] * 20), (904, [float("inf")] * 20), (905, [1.0]), (None, x[5].tolist()), (7, x[7].tolist())]
    rows = spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 as n", "2 as id").repartition(11)
    found = whiten_embeddings(rows).orderBy("vec_id", "component").toPandas()
    assert found["vec_id"].isna().sum() == 16 and len(found) == 302 * 16 and found["vec_id"].max() == 299
    whole = np.floor(64 * x).astype(np.int64)
    fitted = np.unique(whole, axis=0)
    n, centred = len(fitted), whole - fitted.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = centred @ vectors[:, :-17:-1] / np.sqrt(values[:-17:-1])
    own = found[found["vec_id"].notna() & ~found.duplicated(["vec_id", "component"])]
    got = own["whitened"].to_numpy().reshape(-1, 16)
    assert np.allclose(got * np.sign(got[0] * want[0]), want, atol=1e-8)
    assert np.allclose(own["explained"].to_numpy()[:16], values[:-17:-1] / values.sum()) and set(own["n"]) == {n} and own["identity_error"].max() < 1e-9
    assert [int(v) for v in own["deviation"][::16]] == ((n * whole - fitted.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_vectors_that_do_not_differ_have_no_components(spark):
    rows = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert whiten_embeddings(rows).collect() == [] and whiten_embeddings(rows.limit(0)).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 3.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whiten_embeddings(line).collect()} == {1}
