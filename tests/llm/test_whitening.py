"""Whitening agrees with a dense eigensolver, and its sums are exact."""

import random

import numpy as np
import pytest

from fieldbook.llm import whitening as W
from fieldbook.llm.singular import leading_directions
from fieldbook.sources.tables import read_table


@pytest.mark.parametrize("kind", ["plain", "graded", "equal", "deficient", "close", "zero", "one"])
def test_directions_match_a_dense_solver(kind):
    rng = np.random.default_rng(4)
    n = 1 if kind == "one" else 40
    u, v = (np.linalg.qr(rng.standard_normal((n, n)))[0] for _ in range(2))
    values = {
        "plain": np.linspace(9, 1, n), "graded": 10.0 ** -np.linspace(0, 9, n), "equal": np.repeat([3.0, 2.0], n // 2)[:n],
        "deficient": np.append(np.linspace(5, 1, n - 10), np.zeros(10)) if n > 10 else None, "close": 1 + np.arange(n, 0, -1) * 1e-11,
        "zero": np.zeros(n), "one": np.array([2.0]),
    }[kind]
    matrix = (u * values) @ v.T
    squares, directions = leading_directions(matrix, min(n, 30))
    assert np.allclose(squares, values**2, rtol=1e-9 if kind != "graded" else 1e-6, atol=1e-14 * max(1, values[0] ** 2))
    k = int((values[:30] > 0).sum())
    z = directions[:, :k]
    assert np.allclose(z.T @ z, np.eye(k), atol=1e-9)
    assert np.allclose(matrix.T @ (matrix @ z), z * squares[:k], atol=1e-9 * max(1, values[0] ** 2))


def test_rows_match_numpy(spark, sf001):
    table = read_table(spark, sf001, "embeddings")
    x = np.floor(64 * np.array([r["embedding"] for r in table.collect()], np.float64)).astype(int) + 1_000_000
    ids = [r["vec_id"] for r in table.collect()]
    n, centred = len(x), x - x.mean(axis=0)
    e, v = np.linalg.eigh(centred.T @ centred / n)
    e, v = e[::-1], v[:, ::-1]
    whitened = centred @ v[:, :32] / np.sqrt(e[:32])
    far = n * x.astype(object) - x.sum(axis=0).astype(object)
    deviation = dict(zip(ids, (far * far).sum(axis=1), strict=True))
    rows = W.whitening_report(spark, sf001).collect()
    assert len(rows) == 32 * n and all(r["n"] == n and r["deviation"] == deviation[r["vec_id"]] for r in rows)
    assert all(r["identity_error"] < 1e-9 and abs(r["explained"] / (e[r["component"] - 1] / e.sum()) - 1) < 1e-9 for r in rows)
    at = {i: k for k, i in enumerate(ids)}
    got = np.zeros((n, 32))
    for r in rows:
        got[at[r["vec_id"]], r["component"] - 1] = r["whitened"]
    assert np.allclose(np.abs(got), np.abs(whitened), atol=1e-6)


def test_odd_vectors(spark):
    rng = random.Random(3)
    good = [(i, [rng.gauss(0, 1), 5.0, rng.gauss(0, 2)], "x") for i in range(50)]
    odd = [(90, None, "x"), (91, [1.0, None, 2.0], "x"), (92, [float("nan"), 1.0, 1.0], "x"), (93, [float("inf"), 1.0, 1.0], "x"), (94, [], "x"), (95, [1.0], "x")]
    rows = W.whiten(spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, n string")).collect()
    assert {r["vec_id"] for r in rows} == set(range(50)) and len(rows) == 150
    # The second entry never varies.
    assert all((r["whitened"] is None) == (r["component"] == 3) for r in rows)
    assert W.whiten(spark.createDataFrame(odd[:4], "vec_id long, embedding array<float>, n string")).collect() == []
    single = W.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<float>")).collect()
    assert [(r["deviation"], r["whitened"]) for r in single] == [(0, None)] * 4
