"""Byte-pair encoding against the tokenizer library, and its round trip."""

from __future__ import annotations

import random
import time
import weakref
from pathlib import Path

import tiktoken

from panelforge.llm.bpe import BLOCK, SPLIT_PATTERN, _chunk_encoder, decode_documents, encode_documents, merged, parsed_ranks

TEXTS = [
    None, "", " ", "a b  c  d", "Don't stop, we'll see!", "line\n\n  next \t end  ", "日本語テキスト 🙂🙂 I'LL\r\n x",
    "\0\1\x1c\x85 z\xa0 q", "１２３ ½ ④ ٣", "a" * 500, "".join(chr(97 + i * i % 23 + i % 3) for i in range(3000)), "日本語テキスト" * 90, "ﬁ ǅ ʰ ́é", "<|endoftext|>", "word " * 3000, " lead", "tail ",
]


def test_ids_match_the_library_and_decode_to_the_text(documents, ranks_path):
    ranks = parsed_ranks(Path(ranks_path).read_bytes())
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_documents(encode_documents(documents(TEXTS), ranks_path), ranks_path).collect()
    got = {r["doc_id"]: r for r in rows}
    for i, text in enumerate(TEXTS):
        assert got[i]["ids"] == library.encode_ordinary(text or "")
        assert bytes(got[i]["decoded"]) == (text or "").encode()


def test_a_word_of_a_million_bytes(ranks_path):
    ranks = parsed_ranks(Path(ranks_path).read_bytes())
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    word = "".join(random.Random(2).choices("theinga", k=1_000_000))
    start = time.monotonic()
    assert list(merged(word.encode(), ranks)) == library.encode_ordinary(word)
    assert time.monotonic() - start < 60


def test_empty_table(documents, ranks_path):
    assert decode_documents(encode_documents(documents([]), ranks_path), ranks_path).count() == 0


def test_remembered_words_go_with_their_task(ranks_path):
    encode = _chunk_encoder(Path(ranks_path).read_bytes())
    assert encode(" remembered")
    gone = weakref.ref(encode)
    del encode
    assert gone() is None


def test_many_documents_are_decoded_in_blocks(documents, ranks_path):
    texts = [None if i % 7 == 0 else f"text {i} " * (i % 5) for i in range(2 * BLOCK + 100)]
    rows = decode_documents(encode_documents(documents(texts).coalesce(1), ranks_path), ranks_path).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
