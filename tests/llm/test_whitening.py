import numpy as np
import pytest

from tidemark.llm import whitening


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors with ten directions of different spread, repeated rows and rows that cannot be used."""
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 24)) * np.linspace(0.2, 3, 24)).tolist()
    bad = [None, [], [1.0] * 3, [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1e300] * 24]
    return [(i, v) for i, v in enumerate(vectors + vectors[:50] + [vectors[0]] * 200 + bad)] + [(None, vectors[1]), (1, vectors[1])]


def on_grid(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return table.select("vec_id", whitening.on_grid(table.embedding).alias("vector"))


@pytest.mark.parametrize("groups", [whitening.GROUPS, 2])
def test_equals_dense_eigenvectors(spark, rows, monkeypatch, groups):
    monkeypatch.setattr(whitening, "GROUPS", groups)
    found = whitening.whiten(on_grid(spark, rows), components=5).collect()
    assert len(found) == 652
    usable = {(i, tuple(v)) for i, v in rows if v and len(v) == 24 and None not in v and np.isfinite(v).all() and v[0] < 1e9}
    x = {key: np.floor(64 * np.array(key[1])) + 1_000_000 for key in usable}
    distinct = np.unique(list(x.values()), axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    axes = axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    by_id = {i: v for (i, _), v in x.items()}
    got, want = [], []
    for r in found:
        assert r.n == len(distinct) == 400 and r.identity_error < 1e-9
        deviations = [int(r.n) * int(v) - int(s) for v, s in zip(by_id[r.vec_id], distinct.sum(axis=0))]
        assert int(r.deviation) == sum(d * d for d in deviations)
        got.append(r.whitened)
        want.append((by_id[r.vec_id] - distinct.mean(axis=0)) @ axes)
    got, want = np.array(got), np.array(want)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(found[0].explained, values[::-1][:5] / values.sum())


def test_unusable_tables(spark):
    assert whitening.whiten(on_grid(spark, []), 4).collect() == []
    assert whitening.whiten(on_grid(spark, [(1, None), (2, [])]), 4).collect() == []
    same = whitening.whiten(on_grid(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])]), 4).collect()
    assert [(r.vec_id, r.n, int(r.deviation), r.whitened) for r in same] == [(1, 1, 0, []), (2, 1, 0, [])]


def test_fewer_directions_than_components(spark):
    line = [(i, [float(i), 2.0 * i, 0.0, 1.0]) for i in range(50)]
    found = whitening.whiten(on_grid(spark, line), 4).collect()
    assert {len(r.whitened) for r in found} == {1} and abs(sum(r.whitened[0] ** 2 for r in found) / 50 - 1) < 1e-9


@pytest.mark.parametrize("values", [np.r_[100.0, 99.0, 1e-3, np.zeros(57)], np.r_[np.full(8, 5.0), np.ones(52)], np.geomspace(1e6, 1, 60)])
def test_hard_spectra(values):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(60, 60)))[0]
    matrix = axes * values @ axes.T
    found, block = whitening.leading_eigenvectors(lambda q: matrix @ q, 60, 6)
    count = min(6, int((values > 0).sum()))
    assert np.allclose(found, np.sort(values)[::-1][:count], rtol=1e-7)
    assert np.allclose(matrix @ block, block * found, atol=1e-9 * values.max())


def test_deviations_beyond_long_integers():
    centre = whitening.Centre(3, [3 * 10**12, 1])
    found = centre.deviations(np.array([[0, 0], [10**12, 5]]))
    assert [int(v.as_py()) for v in found] == [(3 * 10**12) ** 2 + 1, 14**2]
