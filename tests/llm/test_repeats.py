"""Removal of repeated strings against a count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from panelforge.llm import jobs, repeats


def plain_removal(texts: list[bytes], length: int) -> list[bytes]:
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for text in texts:
        cut = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                cut[i : i + length] = b"\1" * length
        kept.append(bytes(b for b, gone in zip(text, cut, strict=True) if not gone))
    return kept


@pytest.mark.parametrize(("length", "index_pieces"), [(50, 4096), (50, 6), (20, 4096)])
def test_removal_matches_window_counts(documents, monkeypatch, length, index_pieces):
    rnd = random.Random(5)

    def noise(size):
        return "".join(rnd.choice("abcdefgh é") for _ in range(size))

    shared = [noise(90), noise(140), noise(60)]
    texts = [None, "", "x" * 300, "ab" * 100, noise(30), "z\0" * 60 + noise(10), "\0" * 50]
    for _ in range(60):
        parts = [rnd.choice([rnd.choice(shared), noise(40), rnd.choice(shared)[rnd.randrange(40) :]]) for _ in range(4)]
        texts.append("".join(parts))
    texts += texts[10:14]
    ranges = repeats.repeated_ranges
    monkeypatch.setattr(repeats, "repeated_ranges", lambda docs, size: ranges(docs, size, index_pieces=index_pieces))
    rows = repeats.remove_repeats(documents(texts), length).collect()
    got = {r["doc_id"]: r["stripped"] for r in rows}
    data = [(t or "").encode() for t in texts]
    kept = plain_removal(data, length)
    assert [bytes(got[i]["kept"]) for i in range(len(texts))] == kept
    assert [got[i]["n_removed"] for i in range(len(texts))] == [len(a) - len(b) for a, b in zip(data, kept, strict=True)]


def test_run_length_index_finds_longest_matches():
    strings = [b"banana bandana", b"anagram", b"banana"]
    text = b"\0".join(strings) + b"\0"

    def longest(i):
        best = 0
        for j in range(len(text)):
            size = 0
            while i != j and max(i, j) + size < len(text) and text[i + size] == text[j + size] != 0:
                size += 1
            best = max(best, size)
        return best

    assert repeats.RunLengthIndex(strings).matching_statistics().tolist() == [longest(i) for i in range(len(text))]


def test_empty_table(documents):
    assert repeats.remove_repeats(documents([]), 50).count() == 0


def test_a_column_of_the_result_s_name_is_replaced(spark):
    docs = spark.createDataFrame([(1, "ab" * 60, 5, "x")], "doc_id long, text string, stripped int, own string")
    row = repeats.remove_repeats(docs, 50).first()
    assert (row["stripped"]["n_removed"], row["own"], len(row)) == (120, "x", 4)


def test_job_returns_the_remaining_text(spark, documents, tmp_path):
    rnd = random.Random(7)
    shared, own = ("".join(rnd.choice("abcdefgh ") for _ in range(size)) for size in (450, 90))
    # The bytes of é and è start alike, so the cut parts these characters.
    texts = [own + shared + "é", shared + "è", own, None]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in jobs.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert [rows[i]["text"] for i in range(4)] == [own + "\ufffd", "\ufffd", own, ""]
    kept = plain_removal([(t or "").encode() for t in texts], 400)
    assert [rows[i]["kept_sha256"] for i in range(4)] == [hashlib.sha256(k).hexdigest() for k in kept]
