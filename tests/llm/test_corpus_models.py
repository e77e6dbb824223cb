"""Quality trees and the language model: held-out accuracy, exact word counts, gradients."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from panelforge.llm.language_model import END, TRAIN_STEPS, UNITS, Lexicon, RecurrentModel, _windows, score_texts
from panelforge.llm.quality import fit_quality_model, fit_trees, quality_score


def test_trees_learn_a_rule_and_keep_to_it(spark, documents):
    rnd = random.Random(8)
    words = [f"word{i}" for i in range(500)]
    texts, labels = [None, ""], []
    for _ in range(600):
        good = rnd.random() < 0.7
        texts.append(" ".join(w if good else f"{w}!!" for w in rnd.choices(words, k=rnd.randrange(5, 80))))
        labels.append((len(texts) - 1, int(good)))
    docs = documents(texts)
    table = spark.createDataFrame([*labels[:400], (0, None)], "doc_id long, quality int")
    model = fit_quality_model(docs, table)
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", quality_score(model).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == label for i, label in labels[400:]]) > 0.97
    assert fit_quality_model(docs, table.limit(0)).score(np.zeros((1, 15))).tolist() == [0.5]


def test_trees_with_one_label_score_its_share():
    model = fit_trees(np.random.default_rng(0).random((8, 15)), np.ones(8))
    assert model.score(np.zeros((2, 15))) == pytest.approx([0.9, 0.9])


def test_counts_are_exact_and_the_model_beats_them(documents):
    rnd = random.Random(9)
    texts = [None, "", "UNSEEN ünseen"]
    for _ in range(1500):
        start = rnd.randrange(40)
        texts.append(" ".join(f"w{(start + i) % 40}" for i in range(rnd.randrange(1, 60))))
    docs = documents(texts)
    rows = {r["doc_id"]: r for r in score_texts(docs, docs.where("doc_id >= 300")).collect()}
    tokens = [[*(t or "").encode().lower().split(), END] for t in texts]
    counts = Counter(w for own in tokens[300:] for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert rows[i]["train_tokens"] == total
    held_out = range(3, 300)
    assert sum(rows[i]["score"] for i in held_out) > sum(rows[i]["base_score"] for i in held_out)


def test_no_training_text_leaves_every_word_unknown(documents):
    docs = documents(["a b"])
    row = score_texts(docs, docs.limit(0)).first()
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0.0)


def test_gradients_match_differences():
    lexicon = Lexicon({END: 0, b"a": 1, b"b": 2}, np.array([3, 5, 2]), np.zeros(24), 10, 3)
    model = RecurrentModel(RecurrentModel.from_counts(lexicon).flat.astype(np.float64))
    symbols = np.array([[0, 1, 2, 4100, 1], [0, 2, 2, 0, -1]])
    gradient = model.gradients(symbols)
    texts = [symbols[0, 1:], symbols[1, 1:4]]
    for at in np.argsort(-np.abs(gradient))[:40:4]:
        changed = []
        for shift in (1e-3, -1e-3):
            flat = model.flat.copy()
            flat[at] += shift
            changed.append(-RecurrentModel(flat).text_scores(texts).sum() / 7)
        assert gradient[at] == pytest.approx((changed[0] - changed[1]) / 2e-3, rel=0.02, abs=1e-4)


def test_word_order_is_learnt_from_all_of_a_long_text(documents):
    cycle = [f"w{i * 7 % 40}" for i in range(40)]
    docs = documents([" ".join(cycle * 500)] * 4 + [" ".join(cycle * 5)])
    row = score_texts(docs, docs.where("doc_id < 4")).where("doc_id = 4").first()
    assert row["score"] > row["base_score"] / 3


def test_training_windows_cover_whole_texts_and_carry_their_states():
    sizes = [2, 5000, TRAIN_STEPS, TRAIN_STEPS + 1, TRAIN_STEPS + 2, *range(2, 400, 3)]
    texts = np.split(np.arange(1, sum(sizes) + 1), np.cumsum(sizes)[:-1])
    starts, targets = {int(t[0]) for t in texts}, []
    for batch, state in _windows(iter(texts)):
        assert state.shape == (len(batch), UNITS)
        for row, carried in zip(batch, state, strict=True):
            real = row[row >= 0]
            assert carried[0] == (0 if real[0] in starts else real[0])
            targets += real[1:].tolist()
            carried[:] = real[-1]
    assert sorted(targets) == [i for t in texts for i in t[1:].tolist()]


def test_windows_in_turn_end_in_the_state_of_the_whole():
    lexicon = Lexicon({END: 0, b"a": 1, b"b": 2}, np.array([3, 5, 2]), np.zeros(24), 10, 3)
    model, symbols = RecurrentModel.from_counts(lexicon), np.array([[0, 1, 2, 4100, 1], [0, 2, 2, 1, 0]])
    whole, parts = np.zeros((2, UNITS), dtype=np.float32), np.zeros((2, UNITS), dtype=np.float32)
    model.gradients(symbols, whole)
    model.gradients(symbols[:, :3], parts)
    model.gradients(symbols[:, 2:], parts)
    assert np.abs(whole).max() > 0
    assert np.allclose(whole, parts)


def test_many_texts_are_scored_in_small_windows_as_if_alone(monkeypatch):
    lexicon = Lexicon({END: 0, b"a": 1, b"b": 2}, np.array([3, 5, 2]), np.zeros(24), 10, 3)
    model, rng, met = RecurrentModel.from_counts(lexicon), np.random.default_rng(1), []
    texts = [rng.integers(0, 4120, size) for size in rng.integers(1, 40, 1000)]
    alone = [model.text_scores([text])[0] for text in texts[:50]]
    chances = RecurrentModel.log_chances
    monkeypatch.setattr(RecurrentModel, "log_chances", lambda self, states, *rest: met.append(len(states)) or chances(self, states, *rest))
    assert np.allclose(model.text_scores(texts)[:50], alone, rtol=1e-5)
    assert sum(met) == sum(map(len, texts)) and max(met) <= 4096
