"""Licence notices, benchmark passages and nearest vectors against plain searches."""

from __future__ import annotations

import random

import numpy as np

from panelforge.llm.decontaminate import aligned, benchmark_passages
from panelforge.llm.licenses import scan_licenses
from panelforge.llm.neighbours import nearest_vectors


def test_notices_with_and_without_edits(documents):
    texts = [
        "Under the GNU General\nPublic License, or gnu general public license.", "the GNU Genral Public Lisense v2",
        "ccc by; CC-BY 4.0", "permit license", "Mitt license? MIT licence", None, "", "MIT " * 5000 + "license",
        "an apache licens, the apache license and apache licence", "a gnu general public license", "é mit licens " * 300,
    ]
    got = {r["doc_id"]: r for r in scan_licenses(documents(texts)).collect()}

    def places(i):
        return [(m["label"], m["first_word"], m["last_word"], m["edits"]) for m in got[i]["matches"]]

    assert places(0) == [("gpl", 2, 5, 0), ("gpl", 7, 10, 0)]
    assert places(1) == [("gpl", 1, 4, 2)]
    assert places(2) == [("cc-by", 2, 3, 0)]
    assert places(3) == []
    assert places(4) == [("mit", 0, 1, 1), ("mit", 2, 3, 1)]
    assert (places(5), got[5]["n_words"], places(6)) == ([], 0, [])
    assert places(7) == [("mit", 4999, 5000, 0)]
    assert sorted(places(8)) == [("apache", 1, 2, 1), ("apache", 4, 5, 0), ("apache", 7, 8, 1)]
    assert places(9) == [("gpl", 1, 4, 0)]
    assert places(10) == [("mit", 3 * i + 1, 3 * i + 2, 1) for i in range(300)]


def test_passages_within_a_fifth_of_their_words(spark, documents):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    items = [rnd.choices(words, k=rnd.randrange(12, 60)) for _ in range(40)]
    texts, expected = [None, "", "w1 w2 w3"], set()
    for number in range(200):
        item = rnd.randrange(len(items))
        passage = list(items[item])
        for _ in range(rnd.randrange(0, len(passage) // 6 + 1)):
            at = rnd.randrange(len(passage))
            passage[at : at + 1] = rnd.choice([[], ["new"], [passage[at], "more"]])
        texts.append(" ".join([*rnd.choices(words, k=50), *passage, *rnd.choices(words, k=number % 30)]).title())
        expected.add((len(texts) - 1, item))
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (90, None), (91, "")], "item_id long, text string")
    rows = benchmark_passages(documents(texts), benchmark).collect()
    found = {(r["doc_id"], r["item_id"]) for r in rows}
    assert found <= expected
    assert len(found) >= 0.97 * len(expected)
    assert benchmark_passages(documents([]), benchmark).count() == 0
    assert benchmark_passages(documents(texts), benchmark.limit(0)).count() == 0


def test_alignment_counts_word_edits():
    edits, first, last = aligned(np.array([[1, 2, 3, 4]]), np.array([[9, 1, 2, 7, 3, 4, 9]]))
    assert (edits[0], first[0], last[0]) == (1, 1, 5)


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[100:900] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    got = nearest_vectors(table, table.where("vec_id % 20 = 0"), nearest=20).toPandas()
    exact, hits = vectors.astype(np.float64), 0
    for query in range(0, 3000, 20):
        scores = np.round(exact @ exact[query], 9)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        own = got[got["query_id"] == query].sort_values("rank")
        assert len(own) == 20
        assert np.allclose(own["score"], exact[own["vec_id"]] @ exact[query])
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.95 * 150 * 20
    few = table.where("vec_id < 3")
    assert nearest_vectors(few, few, nearest=20).count() == 6
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_beside_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2400, 64))
    vectors[:800] = vectors[0] + 0.05 * rng.normal(size=(800, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 10 = 0"), nearest=20).toPandas()
    scores = vectors[::10] @ vectors.T
    scores[np.arange(240), np.arange(0, 2400, 10)] = -np.inf
    best = (-scores).argsort(axis=1)[:, :20]
    found = got.sort_values(["query_id", "rank"])["vec_id"].to_numpy().reshape(240, 20)
    assert (found == best).all()


def test_equal_scores_go_to_smaller_keys(spark):
    rows = [(i, [1.0, float(i * 7 % 50)]) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    query = spark.createDataFrame([(3, [1.0, 0.0])], table.schema)
    assert [r["vec_id"] for r in nearest_vectors(table, query, nearest=5).orderBy("rank").collect()] == [0, 1, 2, 4, 5]
