"""Removal of long byte strings that occur more than once, through run-length suffix indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.common import pinned, text_bytes

#: Bytes of the short strings whose hashes deal windows out, and most windows in one piece.
SEED, PIECE_WINDOWS = 32, 4096
#: Windows hashed at once, so that a huge text needs little memory.
SLICE = 1 << 20
#: Slots, less one, of the bitmaps that spare single keys and pieces the later steps.
SIEVE_MASK = (1 << 27) - 1
#: Pieces that a run-length index holds on average.
GROUP_PIECES = 512


def _seed_hashes(data: np.ndarray, seed: int) -> np.ndarray:
    """A mixed 64-bit hash of every ``seed`` bytes, by doubling; ``seed`` is a power of two."""
    hashes, size, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < seed:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % 2**64
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def key_runs(text: bytes, length: int) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows of ``length`` bytes that share a key, slice by slice.

    A window's key is the smallest hash among its short strings, so equal
    windows have equal keys wherever they stand, and neighbours mostly share
    one. Yields (slice start, slice, run starts, run ends, keys, whether the
    key's string repeats in the slice).
    """
    seed = 1 << (min(SEED, length).bit_length() - 1)
    reach = length - seed + 1
    for at in range(0, len(text) - length + 1, SLICE):
        part = text[at : at + SLICE + length - 1]
        hashes = _seed_hashes(np.frombuffer(part, dtype=np.uint8), seed)
        least, size = hashes, 1
        while 2 * size <= reach:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        windows = len(part) - length + 1
        least = np.minimum(least[:windows], least[reach - size :])
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        low, times = np.unique(hashes[hashes <= least.max()], return_counts=True)
        keys = least[starts]
        yield at, part, starts, np.append(starts[1:], windows), keys, np.isin(keys, low[times > 1])


def _bitmap(slots: DataFrame) -> np.ndarray:
    """Fixed-size bitmap of the given slots (from 1), whatever their number."""
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    bits = np.zeros((SIEVE_MASK + 1) // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        at = (row["part"] - 1) * len(row["bits"])
        bits[at : at + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def repeated_keys(rows: DataFrame, length: int) -> np.ndarray:
    """Bitmap of the keys that occur more than once; others pass it only by chance."""
    mask = np.uint64(SIEVE_MASK)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)]
            for value in batch.column(0):
                for *_, keys, again in key_runs(value.as_py(), length):
                    found += [keys & mask, keys[again] & mask]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.int64) + 1)], names=["slot"])

    counted = rows.select("text").mapInArrow(slots, "slot long").groupBy("slot").agg(F.count("*").alias("n"))
    return _bitmap(counted.where("n > 1"))


def pieces(text: bytes, length: int, sieve: np.ndarray) -> Iterator[tuple[int, int, int, int, bool]]:
    """Pieces of a text whose keys pass the sieve: (start, windows, key, content hash, key repeats nearby)."""
    for at, part, *runs in key_runs(text, length):
        slots = (runs[2] & np.uint64(SIEVE_MASK)).astype(np.int64)
        kept = (sieve[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
        starts, ends, keys, again = (column[kept] for column in runs)
        for start, end, key, repeats in zip(
            starts.tolist(), ends.tolist(), keys.view(np.int64).tolist(), again.tolist(), strict=True
        ):
            for first in range(start, end, PIECE_WINDOWS):
                last = min(first + PIECE_WINDOWS, end)
                content = xxhash.xxh64_intdigest(part[first : last - 1 + length]) - 2**63
                yield at + first, last - first, key, content, repeats


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of a collection, with samples at the ends of its runs.

    Inside a run of the transform, neighbouring suffixes stay neighbours when
    both move one byte to the left, and their common prefix grows by one. So
    the common prefixes at the run ends are enough to stream the longest match
    of every position with any other position, from left to right.
    """

    def __init__(self, collection: list[bytes]) -> None:
        # Zero ends each string; UTF-8 has no byte 255, which stands for a zero in the text.
        data = b"".join(text.replace(b"\0", b"\xff") + b"\0" for text in collection)
        self.text = np.frombuffer(data, dtype=np.uint8)
        self.starts = np.cumsum([0, *(len(text) + 1 for text in collection)])
        sizes = np.diff(self.starts)
        self.left = (np.repeat(self.starts[1:], sizes) - 1 - np.arange(len(data))).astype(np.int32)
        padded = np.concatenate([self.text, np.zeros(8, dtype=np.uint8)])
        words = np.zeros(len(data), dtype=np.uint64)
        for step in range(8):
            words = words << np.uint64(8) | np.where(step < self.left, padded[step : step + len(data)], 0).astype(np.uint64)
        self.words = words
        rows = self._sorted_suffixes()
        before = self.text[rows - 1]
        edge = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
        common = self._common_prefix(rows[edge - 1], rows[edge])
        self.run_heads, self.run_tails, self.common = rows[edge], rows[edge - 1], common

    def _sorted_suffixes(self) -> np.ndarray:
        """Suffixes in order, each ending with its string; ties are refined by prefix doubling."""
        count = len(self.words)
        rows = self.words.argsort(kind="stable")
        ordered, slots = self.words[rows], np.arange(count)
        fresh = np.concatenate([[True], (ordered[1:] != ordered[:-1]) | (self.left[rows[1:]] < 8)])
        rank, size = np.empty(count, dtype=np.int64), 8
        while True:
            rank[rows[slots]] = np.maximum.accumulate(np.where(fresh, slots, 0))
            tied = ~(fresh & np.append(fresh[1:], True))
            slots = slots[tied]
            if not len(slots):
                return rows
            own = rows[slots]
            keys = rank[own] * count + rank[np.minimum(own + size, count - 1)]
            order = keys.argsort(kind="stable")
            rows[slots], keys = own[order], keys[order]
            fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
            size *= 2

    def _common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common, open_, at = np.zeros(len(a), dtype=np.int64), np.arange(len(a)), 0
        while len(open_):
            x, y = a[open_] + at, b[open_] + at
            differ = self.words[x] ^ self.words[y]
            least = np.minimum(np.minimum(self.left[x], self.left[y]), 8)
            spots = (differ.byteswap().view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
            common[open_] += np.where(differ == 0, least, np.minimum(spots, least))
            open_ = open_[(differ == 0) & (least == 8)]
            at += 8
        return common

    def matching_statistics(self) -> np.ndarray:
        """Length of the longest match of each position with any other position."""
        places = np.arange(len(self.text))
        longest = np.zeros(len(places), dtype=np.int64)
        for sampled in (self.run_heads, self.run_tails):
            reach = np.zeros(len(places), dtype=np.int64)
            np.maximum.at(reach, sampled, sampled + self.common)
            longest = np.maximum(longest, np.maximum.accumulate(reach) - places)
        return longest

    def long_matches(self, length: int) -> Iterator[list[tuple[int, int]]]:
        """For each string, the byte ranges that matches of at least ``length`` bytes cover."""
        long = self.matching_statistics() >= length
        for start, end in zip(self.starts[:-1], self.starts[1:], strict=True):
            turns = np.flatnonzero(np.diff(long[start:end].astype(np.int8), prepend=0, append=0))
            yield [(int(lo), int(hi) - 1 + length) for lo, hi in turns.reshape(-1, 2)]


def _indexed(group: pd.DataFrame, length: int) -> pd.DataFrame:
    found = RunLengthIndex(group["piece"].tolist()).long_matches(length)
    group = group.assign(ranges=[[{"lo": lo, "hi": hi} for lo, hi in ranges] for ranges in found])
    return group.loc[(group["copies"] == 1) & (group["ranges"].map(len) > 0), ["key", "content", "ranges"]]


def repeated_ranges(docs: DataFrame, length: int, row: str = "row", text: str = "text", index_pieces: int = 4096) -> DataFrame:
    """(row, ranges) of the bytes that a string of ``length`` bytes found elsewhere covers.

    ``row`` identifies equal rows. Only rows with such bytes are returned;
    ranges are in order and may overlap.
    """
    rows = docs.select(F.col(row).alias("row"), F.col(text).alias("text"))
    sieve = docs.sparkSession.sparkContext.broadcast(repeated_keys(rows, length))
    place = pa.struct([("start", pa.int64()), ("windows", pa.int64()), ("key", pa.int64()), ("content", pa.int64()), ("again", pa.bool_())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, value in enumerate(batch.column(1)):
                columns = list(zip(*pieces(value.as_py(), length, sieve.value), strict=True))
                if columns:
                    same = pa.array([batch.column(0)[i].as_py()] * len(columns[0]), pa.int64())
                    arrays = [pa.array(c, f.type) for c, f in zip(columns, place, strict=True)]
                    yield pa.RecordBatch.from_arrays([same, *arrays], names=["row", *(f.name for f in place)])

    cuts = pinned(rows.mapInArrow(cut, "row long, start long, windows long, key long, content long, again boolean"))
    distinct = pinned(
        cuts.groupBy("key", "content").agg(
            F.count("*").alias("copies"), F.max("again").alias("again"), F.min(F.struct("row", "start", "windows")).alias("at")
        )
    )
    keys = distinct.groupBy("key").agg(F.count("*").alias("variants"), F.max("again").alias("again"))
    # A key with one piece needs no index: its windows repeat only as the whole piece does.
    mixed = pinned(
        distinct.drop("again")
        .join(keys.where("variants > 1 or again"), "key")
        .select("key", "content", "copies", "variants", F.col("at.row").alias("row"), F.col("at.start").alias("start"))
    )
    place_slot = F.col("key").bitwiseXOR(F.col("content")).bitwiseXOR(F.col("row")).bitwiseXOR(F.col("start"))
    wanted = docs.sparkSession.sparkContext.broadcast(_bitmap(mixed.select((place_slot.bitwiseAND(SIEVE_MASK) + 1).alias("slot"))))

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py()
                for start, windows, key, content, _ in pieces(text, length, sieve.value):
                    slot = (key ^ content ^ own ^ start) & SIEVE_MASK
                    if wanted.value[slot >> 3] >> (slot & 7) & 1:
                        found.append({"key": key, "content": content, "piece": text[start : start + windows - 1 + length]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("key", pa.int64()), ("content", pa.int64()), ("piece", pa.binary())]))

    copied = rows.mapInArrow(copy, "key long, content long, piece binary")
    size = F.lit(length - 1)
    texts = pinned(
        copied.join(mixed.select("key", "content", "copies", "variants"), ["key", "content"]).dropDuplicates(["key", "content"])
    )
    groups = max(1, texts.count() // GROUP_PIECES)
    ranges = "array<struct<lo: long, hi: long>>"
    shared = (
        texts.where(F.col("variants") <= index_pieces)
        .groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)))
        .applyInPandas(lambda group: _indexed(group, length), f"key long, content long, ranges {ranges}")
    )
    crowded = _counted_windows(texts.where(F.col("variants") > index_pieces), length)
    whole = distinct.where("copies > 1").select("key", "content")
    parts = cuts.join(shared.unionByName(crowded), ["key", "content"]).select("row", "start", F.inline("ranges"))
    covered = parts.select("row", (F.col("start") + F.col("lo")).alias("lo"), (F.col("start") + F.col("hi")).alias("hi")).unionByName(
        cuts.join(whole, ["key", "content"]).select("row", F.col("start").alias("lo"), (F.col("start") + F.col("windows") + size).alias("hi"))
    )
    return covered.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("lo", "hi"))).alias("ranges"))


def _counted_windows(texts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of keys with too many pieces for one index, counted one by one across the cluster."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n = len(text) - length + 1
                windows = [xxhash.xxh64_intdigest(text[i : i + length]) - 2**63 for i in range(n)]
                columns = [[key] * n, [content] * n, list(range(n)), windows]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "content", "lo", "window"])

    single = texts.select("key", "content", "piece").mapInArrow(hashed, "key long, content long, lo long, window long")
    often = single.groupBy("key", "window").agg(F.count("*").alias("n")).where("n > 1")
    return (
        single.join(often, ["key", "window"])
        .groupBy("key", "content")
        .agg(F.collect_list(F.struct("lo", (F.col("lo") + length).alias("hi"))).alias("ranges"))
    )


def merged_spans(ranges: list[dict]) -> list[tuple[int, int]]:
    """Ordered ranges joined where they touch or overlap."""
    spans: list[list[int]] = []
    for own in ranges:
        if spans and own["lo"] <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], own["hi"])
        else:
            spans.append([own["lo"], own["hi"]])
    return [(lo, hi) for lo, hi in spans]


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, text, ranges) to (doc, own), a few hundred documents at a time to keep memory low."""
    kinds = [("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
    for batch in (whole.slice(at, 250) for whole in batches for at in range(0, len(whole), 250)):
        rows = []
        for text, own in zip(batch.column(1), batch.column(2), strict=True):
            data, cuts = text.as_py(), merged_spans(own.as_py() or [])
            starts, ends = [*(lo for lo, _ in cuts), len(data)], [0, *(hi for _, hi in cuts)]
            kept = b"".join(data[lo:hi] for lo, hi in zip(ends, starts, strict=True))
            rows.append({"kept": kept, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(cuts)})
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.struct(kinds))], names=["doc", "own"])


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text", into: str = "stripped") -> DataFrame:
    """``docs`` with each text stripped of its repeated strings: (kept, n_bytes, n_removed, n_spans) in ``into``.

    Removes each byte covered by a string of ``length`` bytes that starts
    anywhere else too, in the same document or another, judged on the texts as
    given. ``kept`` holds the remaining bytes; a cut may part the bytes of one
    character. A column of ``docs`` named ``into`` is replaced.

    Equal strings meet by the smallest hash of their short parts; equal
    pieces of text are settled by counting, and pieces that differ are matched
    in a run-length index per group of keys. Null and empty texts keep
    nothing; rows that repeat a document lose what they share.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.col(key).alias("key"), text_bytes(text).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("key", "text"))
    found = repeated_ranges(rows.where(F.octet_length("text") >= length), length)
    own = T.StructType([T.StructField("kept", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))])
    schema = T.StructType([rows.schema["doc"], T.StructField("own", own)])
    joined = rows.join(found, "row", "left").select("doc", "text", "ranges")
    return joined.mapInArrow(_without, schema).select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != into), F.col("own").alias(into))
