"""Searches along the links between vectors, measured against exact ones."""

from __future__ import annotations

import os

import numpy as np
import pytest

from panelforge.llm import jobs, neighbours, vector_graph
from panelforge.llm.neighbours import nearest_vectors


def _recall(table, queries, **search) -> float:
    """Share of the exact nearest neighbours that a search along the links finds; its scores and ranks must be right."""
    exact = nearest_vectors(table, queries, **search).toPandas()
    found = nearest_vectors(table, queries, beam=jobs.SEARCH_BEAM, **search).toPandas()
    assert len(found) == len(exact)
    both = exact.merge(found, on=["query_id", "vec_id"])
    assert np.allclose(both["score_x"], both["score_y"])
    assert (both["rank_x"] >= both["rank_y"]).all()
    return len(both) / len(exact)


def _random(seed: int, count: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(count, size))


@pytest.mark.parametrize("kind", ["directions", "lengths", "near copies", "clusters"])
def test_most_neighbours_are_found(spark, monkeypatch, kind):
    # Small shards, so that a query visits several.
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1500)
    vectors = _random(1, 3000, 48)
    if kind == "lengths":
        vectors *= np.random.default_rng(2).lognormal(size=(3000, 1))
    elif kind == "near copies":
        vectors[:1000] = vectors[0] + 0.05 * vectors[:1000]
    elif kind == "clusters":
        vectors = 5 * vectors[np.arange(3000) % 40] + 0.1 * vectors
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert _recall(table, table.where("vec_id % 20 = 0")) >= 0.95


def test_given_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    found = jobs.nearest_embeddings(spark, folder).toPandas()
    exact = nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas()
    assert len(found.merge(exact, on=["query_id", "vec_id"])) >= 0.95 * len(exact)
    assert len(found) == len(exact)


def test_odd_vectors(spark):
    """Copies, ties, vectors of other lengths, huge components, unusable vectors, and none at all."""
    rows = [(i, [1.0, float(i * 7 % 50)]) for i in range(50)]
    rows += [(100 + i, [3.0, 4.0, float(i % 2)]) for i in range(40)]
    rows += [(200, [1e200, 1.0, 1.0, 1.0]), (201, [-1e200, 1.0, 1.0, 1.0]), (202, [1.0, 0.0, 0.0, 0.0]), (203, [5.0])]
    rows += [(300, None), (301, []), (302, [0.0, 0.0]), (303, [float("nan"), 1.0]), (304, [None, 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert _recall(table, table) == 1
    assert nearest_vectors(table.limit(0), table, beam=8).count() == 0
    assert nearest_vectors(table, table.limit(0), beam=8).count() == 0


def test_links_keep_different_directions():
    """Of two copies beside a vector one is linked; the vector on the other side is linked too."""
    vectors = np.array([[0.0, 0.0], [1.0, 0.0], [1.01, 0.0], [-2.0, 0.0]])
    links = vector_graph.diverse_links(vectors, np.array([0]), np.array([[3, 2, 1, 0, 1, -1]]))
    assert links[0][links[0] >= 0].tolist() == [1, 3]
