"""N-gram groups against brute force over all pairs. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelforge.llm import jaccard
from panelforge.llm.jaccard import Levels, fragment_keys, jaccard_groups, ngram_set


def plain_set(text, size=3):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts, ids, percent=90):
    sets, group = [plain_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(i for i, own in zip(ids, group, strict=True) if own == g) for g in set(group)}
    return {i: (len(s), least[g]) for i, s, g in zip(ids, sets, group, strict=True)}


def _edited(rnd, text, edits):
    words = text.split()
    for _ in range(edits):
        at = rnd.randrange(len(words))
        words[at : at + rnd.randrange(2)] = [f"new{rnd.randrange(99)}"] * rnd.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize("part", [4096, 8])
def test_groups_match_all_pairs(documents, monkeypatch, part):
    monkeypatch.setattr(jaccard, "GROUP_PART", part)
    monkeypatch.setattr(jaccard, "SET_PIECE", 8 * part)
    monkeypatch.setattr(jaccard, "FEW", part // 4 % 16)
    monkeypatch.setattr(jaccard, "BROADCAST_BYTES", part * 1000 - 8000)
    rnd = random.Random(part)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "two words", "two  Words", "two other", "a b c", "a b c d", "é ß a"]
    for length in (9, 11, 12, 13, 20, 40, 150, 400):
        base = " ".join(rnd.choices(words, k=length))
        texts += [base, base.upper(), *(_edited(rnd, base, rnd.randrange(1 + length // 25)) for _ in range(12))]
    # A long chain of near copies, and texts that share most, but not enough.
    chain = " ".join(rnd.choices(words, k=120))
    for _ in range(25):
        texts.append(chain := _edited(rnd, chain, 2))
    passage = " ".join(rnd.choices(words, k=160))
    texts += [passage + " " + " ".join(rnd.choices(words, k=rnd.randrange(8, 26))) for _ in range(40)]
    ids = rnd.sample(range(10_000), len(texts))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_groups(documents(texts, ids)).collect()}
    assert got == plain_groups(texts, ids)


def test_sets_of_texts_that_only_share_a_passage_stay_where_they_are(documents, monkeypatch):
    moved, segments = [], jaccard._segments

    def counted(sets, wanted, levels):
        moved.append(wanted.count())
        return segments(sets, wanted, levels)

    monkeypatch.setattr(jaccard, "_segments", counted)
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rnd.choices(words, k=160))
    texts = [passage + " " + " ".join(rnd.choices(words, k=40)) for _ in range(30)]
    copy = " ".join(rnd.choices(words, k=200))
    texts += [copy, copy + " end"]
    got = {r["doc_id"]: r["component_id"] for r in jaccard_groups(documents(texts)).collect()}
    assert got == {i: min(i, 30) for i in range(32)}
    assert sum(moved) == 2


def test_similar_sets_share_a_key():
    rng, levels = np.random.default_rng(4), Levels(90)
    for _ in range(3000):
        size = int(rng.integers(10, 80))
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        total = 2 * len(a)
        gone = int(rng.integers(0, levels.most_apart(total) + 1))
        b = np.sort(np.concatenate([rng.permutation(a)[gone:], rng.integers(0, 1 << 63, int(rng.integers(0, gone + 1))).astype(np.uint64)]))
        both = len(np.intersect1d(a, b))
        if len(b) and not np.array_equal(a, b) and 100 * both >= 90 * (len(a) + len(b) - both):
            assert set(fragment_keys(a, levels)) & set(fragment_keys(b, levels))


def test_long_text_is_read_in_pieces(monkeypatch):
    text = " ".join(str(i * i % 977) for i in range(3000)).encode()
    whole = ngram_set(text, 3)
    monkeypatch.setattr(jaccard, "TEXT_PIECE", 100)
    assert np.array_equal(ngram_set(text, 3), whole) and len(whole) == len(plain_set(text.decode()))


def test_repeated_and_missing_keys(documents):
    assert jaccard_groups(documents([])).count() == 0
    rows = jaccard_groups(documents(["a b c d", "a b c d", "lonely words here", None], [None, 7, None, 7])).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in rows) == [(-1, -1), (-1, 7), (7, 7), (7, 7)]
