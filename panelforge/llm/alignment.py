"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Places where a token of each ends cut a text into groups. A document's tokens
are kept as two lists in which the last token of a group is stored as its
complement (``~id``, below zero). Any byte range of a document gives such a
fragment: what comes before its first complement continues a group of the
fragment before, what comes after its last one stays open for the next.
Fragments join associatively, so a very long document is encoded by many
tasks and put together in a tree.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.bpe import SPLIT_PATTERN
from panelforge.llm.common import bounded_floor, pinned
from panelforge.plans.workspace import shared_root

#: Neither tokenizer has a token that spans a space between two word characters.
BETWEEN_WORDS = re.compile(r"(?<=\w)(?= \w)")
#: Characters after which a text is cut at the next such place, and bytes of a fragment.
PIECE, BYTE_RANGE = 1 << 16, 1 << 18
#: Fragments joined at a time, and tokens whose links are made at a time.
FAN, BLOCK = 64, 1 << 19
#: Bits of a token id in a pair of ids, and most pairs whose counts every task gets.
ID_BITS, SHARED_PAIRS = 20, 1 << 19


def byte_level_tokens(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary, whose entries write each byte as a printable character."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    return {bytes(byte_of[char] for char in entry): number for entry, number in vocabulary.items()}


class TokenizerPair:
    """A byte-level tokenizer (JSON file) and a piece tokenizer (model file) of the same text."""

    def __init__(self, bpe_json: bytes, piece_model: bytes) -> None:
        described = json.loads(bpe_json)
        special = {token["content"] for token in described["added_tokens"]}
        tokens = byte_level_tokens({entry: number for entry, number in described["model"]["vocab"].items() if entry not in special})
        merged = [tokens[entry] for entry in byte_level_tokens({"".join(pair): 0 for pair in described["model"]["merges"]})]
        if merged != sorted(merged):
            raise ValueError("the merges of the byte-level tokenizer are not in the order of their token ids")
        self._bpe = tiktoken.Encoding("pair", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        self.tokens = (
            {number: token for token, number in tokens.items()},
            {i: bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)},
        )
        self.lengths = [np.array([len(own.get(i, b"")) for i in range(max(own) + 1)]) for own in self.tokens]

    def fragments(self, piece: str) -> list[tuple[np.ndarray, np.ndarray]]:
        """The tokens that end in each byte range of a piece, which starts with a space.

        There are none if the tokens of one side spell another text.
        """
        text = piece.encode()
        lists = self._bpe.encode_ordinary(piece), self._pieces.encode(piece[1:])
        if any(b"".join(map(tokens.__getitem__, own)) != text for tokens, own in zip(self.tokens, lists, strict=True)):
            return []
        ids = [np.array(own, np.int32) for own in lists]
        ends = [lengths[own].cumsum() for lengths, own in zip(self.lengths, ids, strict=True)]
        for own, end, other in ((ids[0], ends[0], ends[1]), (ids[1], ends[1], ends[0])):
            np.invert(own, out=own, where=other[np.searchsorted(other, end)] == end)
        cuts = [[0, *np.searchsorted(end, np.arange(BYTE_RANGE, len(text), BYTE_RANGE), side="right"), len(end)] for end in ends]
        ranges = zip(*(pairwise(cut) for cut in cuts), strict=True)
        return [(ids[0][a:after_a], ids[1][b:after_b]) for (a, after_a), (b, after_b) in ranges]


@lru_cache(maxsize=1)
def _tokenizers(bpe_json: bytes, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(bpe_json, piece_model)


def _pieces_of(text: str) -> list[str]:
    """A text behind one space, cut between words into pieces that each start with a space."""
    text, pieces, start = " " + text, [], 0
    while (found := BETWEEN_WORDS.search(text, start + PIECE)) is not None:
        pieces.append(text[start : found.start()])
        start = found.start()
    return [*pieces, text[start:]]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        rows = [
            (document, own, i, len(pieces), piece)
            for document, own, text in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True)
            for pieces in [_pieces_of(text or "")]
            for i, piece in enumerate(pieces)
        ]
        yield _batch(rows, _PIECE)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


_PIECE = pa.schema([("document", pa.int64()), ("id", pa.int64()), ("piece", pa.int64()), ("pieces", pa.int64()), ("text", pa.string())])
_FRAGMENT = pa.schema(
    [(c, pa.int64()) for c in ("document", "id", "part")] + [(c, pa.bool_()) for c in ("alone", "sound")] + [(c, pa.list_(pa.int32())) for c in "ab"]
)


def _joined(fragments: DataFrame, *groups: Column) -> DataFrame:
    """Fragments of each group put one after the other."""
    in_order = F.array_sort(F.collect_list(F.struct("part", "a", "b")))
    lists = [F.flatten(in_order.getField(side)).alias(side) for side in "ab"]
    return fragments.groupBy("document", "id", *groups).agg(F.min("part").alias("part"), F.bool_and("sound").alias("sound"), *lists)


def align_tokens(docs: DataFrame, bpe_path: str, piece_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Both tokenizers' ids of every whole text: (document, key, a, b), see the module's text for a and b.

    ``document`` numbers the rows, so that rows that repeat a key stay apart.
    The byte-level tokenizer reads the text behind one space, as the piece
    tokenizer adds one. Special tokens in a text are plain text. Null and
    empty texts, and those that the tokens do not spell exactly, have empty
    lists. A single word is encoded by one task, however long it is. The
    result is a table in the cluster's shared folder.
    """
    files = Path(bpe_path).read_bytes(), Path(piece_path).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*files)
        for batch in _slices(batches):
            rows = []
            for document, own, piece, pieces, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = tokenizers.fragments(text) if pieces > 1 or text != " " else []
                alone = pieces == 1 and len(found) < 2
                rows += [(document, own, piece << 24 | i, alone, bool(found), *f) for i, f in enumerate(found or [([], [])])]
            yield _batch(rows, _FRAGMENT)

    numbered = docs.select(F.monotonically_increasing_id().alias("document"), F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    pieces = numbered.mapInArrow(_cut, "document long, id long, piece long, pieces long, text string")
    fragments = pieces.repartition("document", "piece").mapInArrow(
        encode, "document long, id long, part long, alone boolean, sound boolean, a array<int>, b array<int>"
    )
    path = f"{shared_root(docs.sparkSession)}/alignment-{uuid4().hex}"
    fragments.write.option("compression", "zstd").parquet(path)
    fragments = docs.sparkSession.read.parquet(path)
    several = _joined(_joined(fragments.where("not alone"), F.floor(F.col("part") / (FAN << 24)).alias("branch")))
    nothing = F.array().cast("array<int>")
    lists = [F.when(F.col("sound"), F.col(side)).otherwise(nothing).alias(side) for side in "ab"]
    return fragments.where("alone").unionByName(several, allowMissingColumns=True).select("document", F.col("id").alias(key), *lists)


def link_counts(a: np.ndarray, b: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct links and how often each occurs.

    A link joins a token of ``a`` and one of ``b`` in the same group; it is
    written as document, id and id in one number. ``document`` numbers the
    tokens' documents in ``a``.
    """
    group_a, group_b = (np.cumsum(own < 0) - (own < 0) for own in (a, b))
    width = np.bincount(group_b, minlength=int(group_a[-1]) + 1 if len(a) else 0)
    first = np.cumsum(width) - width
    ids_a, ids_b = (np.where(own < 0, ~own, own).astype(np.int64) for own in (a, b))
    made = np.cumsum(width[group_a])
    found, start = [], 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(made, made[start] + BLOCK)))
        times = width[group_a[start:stop]]
        left = np.repeat(document[start:stop] << 2 * ID_BITS | ids_a[start:stop] << ID_BITS, times)
        within = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times)
        found.append(np.unique(left | ids_b[np.repeat(first[group_a[start:stop]], times) + within], return_counts=True))
        start = stop
    if len(found) < 2:
        return found[0] if found else (ids_a, ids_a)
    links, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return links, np.bincount(place, weights=np.concatenate([f[1] for f in found])).astype(np.int64)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all documents of a batch (a, b) and the documents' numbers of tokens in each."""
    a, b = batch.column("a"), batch.column("b")
    sizes = [pc.list_value_length(own).to_numpy(zero_copy_only=False) for own in (a, b)]
    return a.flatten().to_numpy(zero_copy_only=False), b.flatten().to_numpy(zero_copy_only=False), *sizes


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, 100) for at in range(0, len(batch), 100))


def link_frequencies(aligned: DataFrame) -> DataFrame:
    """Number of documents that link each pair of ids: (pair, documents); pair is id a, then id b, in one number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            a, b, size, _ = _flat(batch)
            links, _ = link_counts(a, b, np.repeat(np.arange(len(batch)), size))
            pairs, documents = np.unique(links & ((1 << 2 * ID_BITS) - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pairs, documents], ["pair", "documents"])

    return aligned.select("a", "b").mapInArrow(run, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))


def group_digests(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> list[str]:
    """SHA-256 of every document's groups, written in order as ``a1,a2|b1;a3|b2,b3``.

    ``sizes`` holds the number of tokens, of both kinds together, of each
    document. Documents without tokens have an empty text instead.
    """
    group_a, group_b = (np.cumsum(own < 0) - (own < 0) for own in (a, b))
    before_b = np.searchsorted(group_b, group_a)
    until_a = np.searchsorted(group_a, group_b, side="right")
    ids, marks = np.empty(len(a) + len(b), np.int32), np.empty(len(a) + len(b), np.int8)
    for own, place, mark in ((a, np.arange(len(a)) + before_b, 1), (b, np.arange(len(b)) + until_a, 2)):
        ids[place], marks[place] = np.where(own < 0, ~own, own), np.where(own < 0, mark, 0)
    written = pc.binary_join_element_wise(pc.cast(pa.array(ids), pa.large_string()), pa.array([",", "|", ";"], pa.large_string()).take(pa.array(marks)), pa.scalar("", pa.large_string()))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(written).to_numpy(zero_copy_only=False))]).astype(np.int64)
    text, stops = memoryview(written.buffers()[2] or b""), ends[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)].tolist()
    return [hashlib.sha256(text[start : stop - 1]).hexdigest() if stop > start else "" for start, stop in pairwise(stops)]


def alignment_scores(aligned: DataFrame, frequencies: DataFrame, key: str = "doc_id") -> DataFrame:
    """How usual every document's links are.

    (key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256):
    numbers of tokens, groups and links; links whose pair of ids is the one
    found in most documents for its first id; the sum of those document
    counts over all links; and a digest of the groups. Documents without
    tokens have zeros and an empty digest.

    The most frequent pairs, ``SHARED_PAIRS`` at most, go to every task; links
    of all other pairs are joined with their counts.
    """
    first = F.shiftright("pair", ID_BITS)
    best = frequencies.groupBy(first.alias("a")).agg(F.max("documents").alias("best"))
    most = best.toPandas()  # one row per token id at most
    best_of = np.zeros(int(most["a"].max()) + 1 if len(most) else 1, np.int64)
    best_of[most["a"]] = most["best"]
    floor = bounded_floor(frequencies, "documents", SHARED_PAIRS)
    usual = frequencies.where(F.col("documents") >= floor).toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast((usual["pair"].to_numpy(), usual["documents"].to_numpy(), best_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best_of = shared.value
        for batch in _slices(batches):
            a, b, size_a, size_b = _flat(batch)
            rows = len(batch)
            document = np.repeat(np.arange(rows), size_a)
            links, times = link_counts(a, b, document)
            owner, pair = links >> 2 * ID_BITS, links & ((1 << 2 * ID_BITS) - 1)
            place = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[place] == pair if len(pairs) else np.zeros(len(pair), bool)
            count = np.where(known, counts[place] if len(pairs) else 0, 0)
            best = known & (count == best_of[pair >> ID_BITS])
            totals = [np.bincount(owner, weights=w, minlength=rows).astype(np.int64) for w in (times, times * best, times * count)]
            groups = np.bincount(document[a < 0], minlength=rows)
            rest = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(times[~known])], ["pair", "times"])
            borders = np.searchsorted(owner[~known], np.arange(rows + 1)).astype(np.int32)
            columns = [size_a, size_b, groups, *totals]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("document"),
                    batch.column("id"),
                    *(pa.array(c.astype(np.int64)) for c in columns),
                    pa.array(group_digests(a, b, size_a + size_b), pa.string()),
                    pa.ListArray.from_arrays(pa.array(borders), rest),
                ],
                ["document", "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rest"],
            )

    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    schema = ", ".join(["document long", "id long", *(f"{n} long" for n in numbers), "groups_sha256 string, rest array<struct<pair: long, times: long>>"])
    scored = pinned(aligned.select("document", F.col(key).alias("id"), "a", "b").mapInArrow(run, schema))
    rare = frequencies.where(F.col("documents") < floor).withColumn("a", first).join(best, "a")
    late = (
        scored.select("document", F.inline("rest"))
        .join(rare, "pair")
        .groupBy("document")
        .agg(F.sum(F.when(F.col("documents") == F.col("best"), F.col("times")).otherwise(0)).alias("late_best"), F.sum(F.col("times") * F.col("documents")).alias("late_sum"))
    )
    return scored.join(late, "document", "left").select(
        F.col("id").alias(key), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("late_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("late_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
