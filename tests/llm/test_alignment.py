"""Token groups and links of two tokenizers against plain Python with the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from panelforge.llm import alignment
from panelforge.llm.alignment import align_tokens, alignment_scores, byte_level_tokens, link_frequencies


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(text, bpe, pieces, token_bytes):
    """[(ids of a, ids of b)] of a whole text, or none if the tokens spell another one."""
    ids = bpe.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    spelt = [token_bytes[i] for i in ids[0]], [
        bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in ids[1] for p in [pieces.id_to_piece(i)]
    ]
    if not text or any(b"".join(own) != (" " + text).encode() for own in spelt):
        return []
    groups, at, ends = [([], [])], [0, 0], [0, 0]
    while at[0] < len(ids[0]) or at[1] < len(ids[1]):
        side = 0 if ends[0] <= ends[1] and at[0] < len(ids[0]) else 1
        groups[-1][side].append(ids[side][at[side]])
        ends[side] += len(spelt[side][at[side]])
        at[side] += 1
        if ends[0] == ends[1]:
            groups.append(([], []))
    return groups[:-1]


def plain_scores(texts, paths):
    bpe = tokenizers.Tokenizer.from_file(paths[0])
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    token_bytes = {i: token for token, i in byte_level_tokens({e: i for e, i in bpe.get_vocab().items() if i != 50256}).items()}
    grouped = [plain_groups(text or "", bpe, pieces, token_bytes) for text in texts]
    links = [Counter((a, b) for g in groups for a in g[0] for b in g[1]) for groups in grouped]
    documents = Counter(pair for own in links for pair in own)
    best = Counter()
    for (a, _), count in documents.items():
        best[a] = max(best[a], count)
    out = []
    for groups, own in zip(grouped, links, strict=True):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out.append(
            (
                sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), own.total(),
                sum(n for pair, n in own.items() if documents[pair] == best[pair[0]]),
                sum(n * documents[pair] for pair, n in own.items()),
                hashlib.sha256(written.encode()).hexdigest() if groups else "",
            )
        )
    return out


def _made_up_texts():
    rnd = random.Random(9)
    parts = ["the", "über", "don't", "  ", "\n\n", "naïve", "12345", "...", "x" * 40, "漢字かな", "🙂", "<|endoftext|>", "<s>", "<0x0A>", "\t", "éé", "ing", " "]
    texts = [" ".join(rnd.choices(parts, k=rnd.randrange(1, 60))) for _ in range(60)]
    return [None, "", " ", "a", "a▁b", "\x00", " x y", "word " * 400, "nospace" * 300, *texts, texts[0]]


@pytest.mark.parametrize("small", [False, True])
def test_scores_match_the_libraries(documents, paths, monkeypatch, small):
    if small:  # cut documents into many pieces and fragments, and join most counts late
        for name, value in {"PIECE": 40, "BYTE_RANGE": 7, "FAN": 2, "BLOCK": 50, "SHARED_PAIRS": 30}.items():
            monkeypatch.setattr(alignment, name, value)
    texts = _made_up_texts()
    aligned = align_tokens(documents(texts), *paths)
    got = {row["doc_id"]: tuple(row)[1:] for row in alignment_scores(aligned, link_frequencies(aligned)).collect()}
    assert got == dict(enumerate(plain_scores(texts, paths)))


def test_empty_table_and_repeated_keys(documents, paths):
    aligned = align_tokens(documents([]), *paths)
    assert alignment_scores(aligned, link_frequencies(aligned)).count() == 0
    aligned = align_tokens(documents(["one two", "one two", None], [4, 4, None]), *paths)
    rows = alignment_scores(aligned, link_frequencies(aligned)).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"], r["count_sum"]) for r in rows) == [(0, 0, 0), (4, 2, 4), (4, 2, 4)]
