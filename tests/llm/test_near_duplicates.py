"""SimHash groups against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from panelforge.llm.components import connected_components
from panelforge.llm.simhash import BKTree, fingerprint, simhash_groups


def plain_fingerprint(text: str, size: int) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], ids: list[int], bits: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(ids[j] for j, g in enumerate(group) if g == own) for own in group]


def test_groups_match_all_pairs(documents):
    rnd = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(rnd.choices(words, k=300)) for _ in range(12)]
    near = [t.replace(t.split()[k], "changed", 1) for t in base for k in (3, 90)]
    texts = [None, "", "one", "One", "two words", *base, *near, *near[:3], "é ß" * 20]
    ids = rnd.sample(range(1000), len(texts))
    prints = [plain_fingerprint(t, 3) for t in texts]
    for tree_size in (16_384, 8):
        got = {r["doc_id"]: r for r in simhash_groups(documents(texts, ids), tree_size=tree_size).collect()}
        assert [got[i]["fingerprint"] % 2**64 for i in ids] == prints
        assert [got[i]["component_id"] for i in ids] == plain_groups(prints, ids, 2)


def test_empty_table_and_null_keys(documents):
    assert simhash_groups(documents([])).count() == 0
    rows = simhash_groups(documents(["a b c d", "a b c d", "lonely words here"], [None, 7, None])).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in rows) == [(-1, -1), (-1, 7), (7, 7)]


def test_long_text_is_counted_in_blocks():
    text = " ".join(str(i * i) for i in range(40_000))
    assert fingerprint(text.encode(), 3) % 2**64 == plain_fingerprint(text, 3)


def test_tree_search_finds_all_within_radius():
    rng = np.random.default_rng(2)
    prints = np.unique(rng.integers(0, 1 << 14, 500).astype(np.uint64))
    rng.shuffle(prints)
    found = {(int(q), int(n)) for qs, ns in BKTree(prints).within(prints, 2) for q, n in zip(qs, ns, strict=True)}
    apart = np.bitwise_count(prints[:, None] ^ prints)
    assert found == {(int(i), int(j)) for i, j in zip(*np.nonzero(apart <= 2), strict=True)}


def test_components_of_chains_rings_and_loops(spark):
    chain = [(i, i + 1) for i in range(20, 60)]
    edges = [*chain, (1, 2), (2, 3), (3, 1), (9, 9), (None, 4), (70, 5), (5, 70)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    assert got == {**{i: 20 for i in range(20, 61)}, 1: 1, 2: 1, 3: 1, 5: 5, 70: 5}
