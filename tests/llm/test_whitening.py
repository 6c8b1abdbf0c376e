"""Whitening against numpy on small vectors, and its number theory on known matrices."""

import math

import numpy as np
import pytest

from kinlink.llm import whitening as w

SCHEMA = "vec_id long, embedding array<float>, x string, n string"


def whitened(spark, rows, **options):
    return w.whiten(spark.createDataFrame([(i, v, "x", "n") for i, v in rows], SCHEMA), **options).collect()


def check(found, rows, dims, most):
    """Compares every column with a direct computation; components may point either way."""
    kept = [(i, v) for i, v in rows if v and len(v) == dims and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for _, v in kept], dtype=object)
    fit = np.array(sorted(set(map(tuple, x))), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit - sums / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = [k for k in np.argsort(-values) if values[k] > 1e-9][:most]
    assert len(found) == len(kept) * len(order)
    far = {c: (x - sums / n).astype(float) @ axes[:, k] / np.sqrt(values[k]) for c, k in enumerate(order, 1)}
    deviations = ((n * x - sums) ** 2).sum(axis=1)
    got = {}
    for r in found:
        got.setdefault(r.component, []).append((r.vec_id is not None, r.vec_id, r.whitened, r.deviation))
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[order[r.component - 1]] / values.sum(), rel=1e-9)
    ids = [i for i, _ in kept]
    for component, out in got.items():
        assert [i for _, i, _, _ in out] == ids and [d for *_, d in out] == list(deviations)
        ours = np.array([v for *_, v, _ in out])
        assert min(np.abs(ours - far[component]).max(), np.abs(ours + far[component]).max()) < 1e-7


def test_matches_numpy_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 20)) * np.linspace(0.1, 3, 20)
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    rows += [(5, base[5].tolist()), (None, base[6].tolist()), (70, None), (71, []), (72, [1.0] * 3),
             (73, [None] + [0.0] * 19), (74, [math.nan] + [0.0] * 19), (75, [math.inf] * 20)]
    check(whitened(spark, rows), rows, 20, 16)


def test_dependent_dimensions_have_no_component(spark):
    rows = [(i, [i / 4, i / 2, float(i % 3)]) for i in range(12)]
    check(whitened(spark, rows), rows, 3, 16)


def test_equal_eigenvalues_get_orthogonal_components(spark):
    square = [(0, [1.0, 0.0, 0.0]), (1, [-1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [0.0, -1.0, 0.0])]
    found = whitened(spark, square)
    assert {(r.component, r.explained) for r in found} == {(1, 0.5), (2, 0.5)}
    assert max(r.identity_error for r in found) < 1e-9


def test_tables_without_variance(spark):
    assert whitened(spark, []) == whitened(spark, [(1, None)]) == whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(-9, 9, size=(7, 5)).astype(object)
    matrix = a @ a.T * 10**15  # rank 5
    found = w.characteristic_polynomial(spark, matrix)
    assert found[:2] == [0, 0] and found[-1] == 1 and found[-2] == -np.trace(matrix)
    known = [(-1) ** 3 * 2 * 2 * 9, 2 * 2 + 2 * 9 + 2 * 9, -(2 + 2 + 9), 1]  # (x - 2)(x - 2)(x - 9)
    assert [w.roots_above(known, b) for b in (1, 2, 8, 9)] == [3, 1, 1, 0]
    assert w.isolate_root(known, 1, 13) == (9, 0, 1) and w.isolate_root(known, 3, 13) == (2, 1, 2)
