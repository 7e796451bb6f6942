"""Whitened embeddings against a direct computation in exact fractions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from stellate.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, "clash") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("widest", [3, 900, 1 << 40])
def test_bit_planes_give_exact_products(widest):
    x = np.random.default_rng(1).integers(-widest, widest, (150, 5))
    x[:, 3] = 7
    expected = x.astype(object).T @ x.astype(object)
    assert (whitening.cross_products(x) == expected).all()
    assert (whitening.cross_products(x[:1]) == x[:1].astype(object).T @ x[:1].astype(object)).all()


def test_components_equal_a_direct_fit(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(None, data[0].tolist()), (5, data[5].tolist())] * 40
    bad = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] * 20), (904, [1.0]), (905, [])]
    found = whitening.whiten(vectors(spark, rows + bad)).collect()
    assert len(found) == 16 * len(rows)

    x = np.floor(data.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    means = [Fraction(int(s), 300) for s in x.sum(axis=0)]
    apart = np.array([[float(int(v) - m) for v, m in zip(row, means)] for row in x])
    values, directions = np.linalg.eigh(apart.T @ apart / 300)
    values, directions = values[::-1], directions[:, ::-1]
    expected = apart @ directions / np.sqrt(values)
    for r in found:
        place = 0 if r["vec_id"] is None else r["vec_id"]
        k = r["component"] - 1
        assert abs(r["whitened"]) == pytest.approx(abs(expected[place, k]), rel=1e-6, abs=1e-8)
        assert r["n"] == 300 and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[k] / values.sum())
        assert r["deviation"] == sum(int(300 * int(v) - s) ** 2 for v, s in zip(x[place], x.sum(axis=0).tolist()))
    signs = {(r["component"], np.sign(r["whitened"] * expected[r["vec_id"] or 0, r["component"] - 1])) for r in found}
    assert len(signs) == 16


def test_flat_directions_and_empty_tables(spark):
    flat = whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).collect()
    assert {(r["vec_id"], r["component"]): r["whitened"] for r in flat if r["component"] == 2} == {(1, 2): None, (2, 2): None}
    assert sorted(abs(r["whitened"]) for r in flat if r["component"] == 1) == [1.0, 1.0]
    single = whitening.whiten(vectors(spark, [(1, [0.5, 2.0])])).collect()
    assert [r["whitened"] for r in single] == [None, None] and single[0]["identity_error"] is None
    assert whitening.whiten(vectors(spark, [])).count() == 0
