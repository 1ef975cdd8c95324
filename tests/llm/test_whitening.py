"""Whitening against a direct eigendecomposition, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from keyflow.llm.whitening import whiten, whitened_embeddings
from keyflow.sources.tables import load

SCHEMA = "vec_id long, embedding array<float>, n string"


def direct(vectors: list[list[float]], components: int):
    """Variances and absolute whitened coordinates from one covariance matrix."""
    x = np.floor(256 * np.asarray(vectors, np.float32).astype(float))
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    order = np.argsort(-values)[:components]
    return len(distinct), np.abs((x - distinct.mean(0)) @ axes[:, order] / np.sqrt(values[order])), values[order] / values.sum()


def test_equals_a_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 8)) * [5, 3, 2, 1, .5, .4, .3, .2] + 7).astype(np.float32).tolist()
    vectors += vectors[:1] * 200  # a hot vector must not weigh more than once
    got = {r["vec_id"]: r for r in whiten(spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)).collect()}
    n, coordinates, shares = direct(vectors, 4)
    assert len(got) == 500
    assert np.allclose([np.abs(got[i]["whitened"]) for i in range(500)], coordinates, atol=1e-9)
    assert np.allclose(got[0]["explained"], shares)
    assert got[0]["n"] == n and got[0]["identity_error"] < 1e-9
    x = np.floor(256 * np.asarray(vectors)).astype(np.int64)
    sums = np.unique(x, axis=0).sum(0)
    assert [got[i]["deviation"] for i in range(500)] == ((n * x - sums) ** 2).sum(1).tolist()


def test_every_stored_embedding_has_four_components(spark, sf001):
    got = whitened_embeddings(spark, sf001).toPandas()
    stored = load(spark, sf001, "embeddings").toPandas()
    assert len(got) == 4 * len(stored) and not got.duplicated(["vec_id", "component"]).any()
    _, coordinates, _ = direct(stored["embedding"].tolist(), 4)
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[stored["vec_id"]]
    assert np.allclose(np.abs(wide.to_numpy()), coordinates, atol=1e-6)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, "a"), (2, [1.0, None], "a"), (3, [nan, 1.0], "a"), (4, [1.0, -inf], "a"),
            (5, [1.0, 2.0], None), (5, [1.0, 2.0], None), (6, [3.0], "a"), (None, [], "a")]
    got = whiten(spark.createDataFrame(rows, SCHEMA), components=2).collect()
    assert sorted((r["vec_id"] or 0) for r in got) == [0, 5, 5, 6]
    assert {r["n"] for r in got} == {3}


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 1.0], [2.0, 2.0], [4.0, 4.0]]])
def test_tables_without_variance(spark, vectors):
    got = whiten(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert len(got) == len([v for v in vectors if v])
    for row in got:
        assert row["identity_error"] < 1e-6 and np.isfinite(row["whitened"]).all()
        if len(vectors) > 1:
            assert abs(row["whitened"][1]) < 1e-3
