"""Byte-level byte-pair encoding and decoding of documents by a table of token ranks."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, words, numbers, other signs (each with one leading space) and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIRED_SPACE, BETWEEN_WORDS = re.compile(r"\s\s"), re.compile(r"(?<=\S)(?= \S)")
#: Distinct words whose ids a task keeps; the least recently used give way.
KEPT_WORDS = 1 << 17
#: Documents encoded or decoded at once, so that their tokens need little memory.
BLOCK = 500
#: Bytes from which a word's pairs are kept in a heap, and from which it is not remembered.
LONG_WORD = 256


def parsed_ranks(table: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank table (one base64 token and its rank a line)."""
    pairs = (line.split() for line in table.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merged(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one word: its bytes, folded by the lowest-ranked merge until none is left."""
    if word in ranks:
        return (ranks[word],)
    if len(word) > LONG_WORD:
        return _merged_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    absent = len(ranks) + 1
    pairs = [ranks.get(a + b, absent) for a, b in zip(parts, parts[1:], strict=False)]
    while pairs and (best := min(pairs)) < absent:
        at = pairs.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], absent)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], absent)
    return tuple(ranks[part] for part in parts)


def _merged_long(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The same merges with all pairs in a heap: a part at ``i`` ends where ``after[i]`` starts."""
    size = len(word)
    after, before = list(range(1, size + 1)), list(range(-1, size))
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, at, end = heappop(pairs)
        middle = after[at]
        if middle in (0, size) or after[middle] != end:
            continue
        after[at], after[middle], before[end] = end, 0, at
        for start, stop in ((before[at], end), (at, after[end] if end < size else 0)):
            if start >= 0 and stop and (rank := ranks.get(word[start:stop])) is not None:
                heappush(pairs, (rank, start, stop))
    parts, at = [], 0
    while at < size:
        parts.append(ranks[word[at : after[at]]])
        at = after[at]
    return tuple(parts)


def _chunk_encoder(table: bytes) -> Callable[[str], bytes]:
    """Encoder of text chunks into 32-bit ids; the words it remembers go with it, as workers outlive their tasks."""
    ranks, split = parsed_ranks(table), regex.compile(SPLIT_PATTERN).findall

    def word_ids(word: str) -> bytes:
        return array("i", merged(word.encode(), ranks)).tobytes()

    known_word = lru_cache(maxsize=KEPT_WORDS)(word_ids)
    known_chunk = lru_cache(maxsize=KEPT_WORDS)(lambda chunk: b"".join(map(known_word, split(chunk))))

    def encode(chunk: str) -> bytes:
        if len(chunk) <= LONG_WORD:
            return known_chunk(chunk)
        return b"".join((known_word if len(word) <= LONG_WORD else word_ids)(word) for word in split(chunk))

    return encode


def chunks(text: str) -> list[str]:
    """A text cut before every single space between two other characters, where no word of the pattern spans."""
    if PAIRED_SPACE.search(text):
        return BETWEEN_WORDS.split(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


def encode_documents(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: (key, ids).

    A text is split by ``SPLIT_PATTERN`` and a task encodes each distinct
    word once while it remembers it. ``ranks_path`` is read where the job is
    built. Special tokens are plain text. Null and empty texts have no ids.
    """
    table = Path(ranks_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _chunk_encoder(table)
        for batch in (whole.slice(at, BLOCK) for whole in batches for at in range(0, len(whole), BLOCK)):
            ids = [b"".join(map(encode, chunks(value.as_py()))) for value in batch.column(1)]
            ends = pa.array([0, *accumulate(len(own) // 4 for own in ids)], pa.int32())
            flat = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, flat)], names=["id", "ids"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", key)


@lru_cache(maxsize=1)
def _pieces(table: bytes) -> pa.Array:
    by_rank = {rank: token for token, rank in parsed_ranks(table).items()}
    return pa.array([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary())


def decode_documents(encoded: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of its token ids, one token after the other, in column ``decoded``.

    Null ids decode to no bytes; an id outside the table is an error.
    """
    table = Path(ranks_path).read_bytes()

    def joined(column: pa.Array) -> pa.Array:
        pieces = _pieces(table).take(column.flatten())
        if pieces.null_count:
            raise ValueError("a token id is not in the rank table")
        _, ends, data = pieces.buffers()
        token_ends = np.frombuffer(ends, dtype=np.int64)[pieces.offset :]
        counts = pc.list_value_length(column).to_numpy(zero_copy_only=False)
        text_ends = token_ends[np.concatenate([[0], counts.cumsum()]).astype(np.int64)]
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(text_ends), data])
        return whole.cast(pa.binary())

    @F.arrow_udf("binary")
    def texts(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([joined(column.slice(at, BLOCK)) for at in range(0, max(1, len(column)), BLOCK)])

    return encoded.withColumn(decoded, texts(F.coalesce(F.col(ids), F.array().cast("array<int>"))))
