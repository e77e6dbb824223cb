"""Groups of documents whose sets of word n-grams overlap almost entirely, found exactly.

The hash order of all n-grams is cut into fragments. Two sets that differ in
at most ``k`` n-grams are equal in one of ``k + 1`` fragments, so equal
fragments name the pairs to look at. Short sketches of the sets rule out most
pairs that are not similar. The overlap of the others is counted fragment by
fragment and summed per pair.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from panelforge.llm.common import pinned, text_bytes
from panelforge.llm.components import connected_components

WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes of a text whose words are held at once, and n-grams of a set that are compared at once.
TEXT_PIECE, SET_PIECE = 1 << 20, 4096
#: Odd factors that keep the places of a word within its n-gram apart.
PLACES = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Low bits of a fragment's key that hold its level.
LEVEL_BITS = 7
#: Documents whose texts or sets are fetched by a broadcast of their keys; more are joined by a shuffle.
BROADCAST_ROWS = 1 << 20
#: Bytes of n-gram sets up to which every task gets them all; larger ones are joined by a shuffle.
#: Spark's driver holds them several times while it hands them out.
BROADCAST_BYTES = 1 << 24
#: Members of a group that are compared with all others, by round, before the pairs that are left.
CENTRES = (1, 8)
#: Members of a group whose pairs are all joined, and of a larger one that are compared in one task.
FEW, GROUP_PART = 16, 4096


def word_hashes(text: bytes) -> np.ndarray:
    """XXH64 of every word; A-Z are lower-cased and words end at ASCII white space."""
    found, at = array("Q"), 0
    while at < len(text):
        gap = WHITE_SPACE.search(text, at + TEXT_PIECE)
        end = gap.start() if gap else len(text)
        found.extend(map(xxhash.xxh64_intdigest, text[at:end].lower().split()))
        at = end
    return np.frombuffer(found, dtype=np.uint64) if found else np.empty(0, np.uint64)


def ngram_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams; fewer words count as one n-gram."""
    words = word_hashes(text)
    taken = min(size, len(words))
    if not taken:
        return words
    grams = np.full(len(words) - taken + 1, taken, dtype=np.uint64)
    for place in range(taken):
        grams = grams * PLACES[0] + words[place : len(words) - taken + 1 + place] * PLACES[1]
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


class Levels:
    """Set sizes in levels, each with its number of fragments, for similarities of ``percent`` or more."""

    def __init__(self, percent: int) -> None:
        self.percent, self.lows = percent, [1]
        while self.lows[-1] < 1 << 40:
            self.lows.append(max(self.lows[-1] + 1, self.lows[-1] * 3 // 2))

    def most_apart(self, total: int) -> int:
        """N-grams that only one of two similar sets can hold, given the sum of their sizes."""
        return total * (100 - self.percent) // (100 + self.percent)

    def of(self, size: int) -> range:
        """Levels in which a set meets the similar ones: its own, and that of larger sets."""
        return range(bisect_right(self.lows, size) - 1, bisect_right(self.lows, size * 100 // self.percent))

    def largest(self, level: int) -> int:
        return self.lows[level + 1] - 1


def _cut(grams: np.ndarray, fragments: int) -> list[np.ndarray]:
    """The set cut at equal steps of the hash order."""
    borders = np.array([(i << 64) // fragments for i in range(1, fragments)], dtype=np.uint64)
    ends = [0, *np.searchsorted(grams, borders).tolist(), len(grams)]
    return [grams[a:b] for a, b in pairwise(ends)]


def fragment_keys(grams: np.ndarray, levels: Levels) -> Iterator[int]:
    """Keys of a set, each with its level in the low bits; similar but different sets share one at least.

    Many sets have an empty fragment in common, which says little. If it is
    all that two similar sets agree in, each other fragment differs by one
    n-gram, so the next one without one of its n-grams stands in for it.
    """
    for level in levels.of(len(grams)):
        apart = levels.most_apart(2 * levels.largest(level))
        if not apart:
            continue
        parts = _cut(grams, apart + 1)
        for number, part in enumerate(parts):
            seed = level << 40 | number
            if len(part):
                yield xxhash.xxh64_intdigest(part.tobytes(), seed) >> LEVEL_BITS << LEVEL_BITS | level
                continue
            after = parts[(number + 1) % len(parts)]
            for less in (after, *(np.delete(after, i) for i in range(len(after)))):
                yield xxhash.xxh64_intdigest(b"next" + less.tobytes(), seed) >> LEVEL_BITS << LEVEL_BITS | level


def _keyed(docs: DataFrame, size: int, levels: Levels) -> DataFrame:
    """(row, id, text_digest, n, digest, keys) of every document's n-gram set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                sets = [ngram_set(text.as_py(), size) for text in part.column(2)]
                keys = [np.fromiter(fragment_keys(grams, levels), np.uint64).view(np.int64) for grams in sets]
                digests = [xxhash.xxh3_128_digest(grams.tobytes()) for grams in sets]
                columns = [part.column(0), part.column(1), [len(grams) for grams in sets], digests, pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "text_digest", "n", "digest", "keys"])

    rows = docs.select("id", "text_digest", "text").mapInArrow(run, "id long, text_digest string, n long, digest binary, keys array<long>")
    return rows.withColumn("row", F.monotonically_increasing_id())


def _sketch(grams: np.ndarray, bits: int) -> bytes:
    """One bit per remainder of the hashes, set if an odd number of n-grams has it.

    Two sets differ in at least as many n-grams as their sketches in bits.
    """
    counts = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts % 2).astype(np.uint8)).tobytes()


def _ngrams(docs: DataFrame, wanted: DataFrame, size: int, levels: Levels) -> DataFrame:
    """(row, grams, sketches) of the wanted (row, text_digest), made from their texts again; one sketch per level."""
    sketches_type = pa.list_(pa.struct([("level", pa.int32()), ("sketch", pa.binary())]))

    def sketches(grams: np.ndarray) -> list[dict]:
        bits = {level: max(64, 1 << (8 * levels.most_apart(2 * levels.largest(level))).bit_length()) for level in levels.of(len(grams))}
        return [{"level": level, "sketch": _sketch(grams, n)} for level, n in bits.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(text.as_py(), size) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([grams.tobytes() for grams in sets], pa.binary()), pa.array(map(sketches, sets), sketches_type)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "grams", "sketches"])

    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.select("text_digest", "text").join(wanted, "text_digest").dropDuplicates(["row"])
    return texts.select("row", "text").mapInArrow(run, "row long, grams binary, sketches array<struct<level: int, sketch: binary>>")


def _segments(sets: DataFrame, wanted: DataFrame, levels: Levels) -> DataFrame:
    """Wanted (level, row) sets, cut alike within a level: (level, row, segment, n, grams)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"level": [], "row": [], "segment": [], "n": [], "grams": []}
            for level, row, blob in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                grams = np.frombuffer(blob, np.uint64)
                for segment, part in enumerate(_cut(grams, -(-levels.largest(level) // SET_PIECE))):
                    for column, value in zip(out.values(), (level, row, segment, len(grams), part.tobytes()), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_SEGMENT)

    return wanted.join(sets.select("row", "grams"), "row").select("level", "row", "grams").mapInArrow(
        run, "level int, row long, segment int, n long, grams binary"
    )


_SEGMENT = pa.schema([("level", pa.int32()), ("row", pa.int64()), ("segment", pa.int32()), ("n", pa.int64()), ("grams", pa.binary())])


@F.arrow_udf(LongType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of n-grams that two sorted segments share."""
    counts = []
    for a, b in zip(left, right, strict=True):
        both = np.concatenate([np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)])
        both.sort()
        counts.append(int((both[1:] == both[:-1]).sum()))
    return pa.array(counts, pa.int64())


@F.arrow_udf(LongType())
def _bits_apart(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of bits in which two sketches differ."""
    pairs = ((np.frombuffer(side.as_py(), np.uint64) for side in pair) for pair in zip(left, right, strict=True))
    return pa.array([int(np.bitwise_count(a ^ b).sum()) for a, b in pairs], pa.int64())


def _near(pairs: DataFrame, sketches: DataFrame, levels: Levels) -> DataFrame:
    """The (level, a, b) pairs whose sketches allow them to be similar."""
    left, right = (sketches.select("level", F.col("row").alias(s), F.col("n").alias(f"n{s}"), F.col("sketch").alias(f"s{s}")) for s in "ab")
    most = F.expr(f"(na + nb) * {100 - levels.percent} div {100 + levels.percent}")
    return pairs.join(left, ["level", "a"]).join(right, ["level", "b"]).where(_bits_apart("sa", "sb") <= most).select("level", "a", "b")


def _links(pairs: DataFrame, sets: DataFrame, sketches: DataFrame, levels: Levels) -> DataFrame:
    """The (level, a, b) pairs that are similar enough: partial overlaps summed per pair."""
    pairs = pinned(_near(pairs, sketches, levels))
    wanted = pairs.select("level", F.explode(F.array("a", "b")).alias("row")).distinct()
    if 2 * pairs.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    segments = pinned(_segments(sets, wanted, levels))
    left, right = (segments.select("level", F.col("row").alias(s), "segment", F.col("n").alias(f"n{s}"), F.col("grams").alias(f"g{s}")) for s in "ab")
    size = segments.agg(F.sum(F.octet_length("grams"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        left, right = F.broadcast(left), F.broadcast(right)
    partial = pairs.join(left, ["level", "a"]).join(right, ["level", "b", "segment"])
    sums = partial.select("a", "b", "na", "nb", _common("ga", "gb").alias("common")).groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("common"))
    return sums.where((100 + levels.percent) * F.col("common") >= levels.percent * (F.col("na") + F.col("nb"))).select("a", "b")


def _possible_pairs(levels: Levels, members: pd.DataFrame) -> pd.DataFrame:
    """Pairs of different components whose sketches allow them to be similar, of two parts of a group."""
    members = members.sort_values("row", ignore_index=True)
    sketches = np.frombuffer(b"".join(members["sketch"]), np.uint64).reshape(len(members), -1)
    row, component, size = (members[c].to_numpy() for c in ("row", "component", "n"))
    left, right = [row[:0]], [row[:0]]
    for i in range(len(members) - 1):
        others = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
        apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1)
        near = others[apart <= levels.most_apart(size[others] + size[i])]
        left.append(np.full(len(near), row[i]))
        right.append(row[near])
    return pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)}).assign(level=members["level"].iloc[0])[["level", "a", "b"]]


def _rest(shared: DataFrame, sketches: DataFrame, levels: Levels) -> DataFrame:
    """All pairs of different components that share a key and can be similar: (level, a, b)."""
    sizes = shared.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("of_key"))
    members = pinned(shared.join(sizes.where("lo < hi").select("key", "of_key"), "key"))
    few, many = members.where(F.col("of_key") <= FEW), members.where(F.col("of_key") > FEW)
    left, right = (few.select("key", "level", F.col("row").alias(side), F.col("component").alias(f"c{side}")) for side in "ab")
    pairs = left.join(right.drop("level"), "key").where("a < b and ca <> cb").select("level", "a", "b")
    parts = F.ceil(F.col("of_key") / GROUP_PART)
    met = (
        many.join(sketches, ["level", "row"])
        .withColumn("part", F.pmod(F.xxhash64("row"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumns({"lo": F.least("part", "other"), "hi": F.greatest("part", "other")})
    )
    possible = met.groupBy("key", "lo", "hi").applyInPandas(lambda group: _possible_pairs(levels, group), "level int, a long, b long")
    return pairs.unionByName(possible).groupBy("a", "b").agg(F.min("level").alias("level"))


def jaccard_groups(docs: DataFrame, size: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group of every document by the overlap of word n-grams: (key, n_shingles, component_id).

    Documents link when the n-grams that both hold are at least ``percent``
    per cent of those that either holds; ``component_id`` is the smallest key
    reachable over links. Equal sets are compared once. In a group of equal
    fragments one member, then a few more, are compared with those in other
    components. After that all pairs that are still in different components
    and can be similar are compared. So a large group of near copies costs few comparisons, and
    no link is lost.

    Texts with fewer than ``size`` words have one n-gram, the whole sequence.
    Null, empty and blank texts have none and stay alone. Rows that repeat a
    key or have none are documents of their own; a component without any key
    has a null id. An empty table gives no rows; other columns are ignored.
    """
    levels = Levels(percent)
    docs = docs.select(F.col(key).cast("long").alias("id"), text_bytes(text).alias("text")).withColumn("text_digest", F.md5("text"))
    sets = pinned(_keyed(docs, size, levels))
    classes = pinned(sets.where("n > 0").groupBy("digest", "n").agg(F.min("row").alias("row"), F.min("id").alias("least")))
    alone = sets.join(classes.select("row"), "row").select("row", "text_digest", "keys")
    members = alone.select("row", F.explode("keys").alias("key"))
    several = pinned(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    shared = pinned(members.join(several, "key").withColumn("level", F.col("key").bitwiseAND((1 << LEVEL_BITS) - 1).cast("int")))
    related = shared.select("row").distinct().join(alone.select("row", "text_digest"), "row")
    ngrams = pinned(_ngrams(docs, pinned(related), size, levels))
    sketches = pinned(ngrams.select("row", (F.octet_length("grams") / 8).cast("long").alias("n"), F.inline("sketches")))
    shared = shared.withColumn("component", F.col("row"))
    links, labelled = None, shared
    for number in (*CENTRES, 0):
        if number:
            first = [F.min(F.struct(F.xxhash64("row", F.lit(i)), F.col("row").alias("c"), F.col("component").alias("cc"))) for i in range(number)]
            centres = labelled.groupBy("key").agg(F.array(*first).alias("centres")).select("key", F.inline("centres")).select("key", "c", "cc").distinct()
            star = labelled.join(centres, "key").where("component <> cc")
            pairs = star.groupBy(F.least("row", "c").alias("a"), F.greatest("row", "c").alias("b")).agg(F.min("level").alias("level"))
        else:
            pairs = _rest(labelled, sketches, levels)
        found = pinned(_links(pairs, ngrams, sketches, levels))
        links = found if links is None else links.unionByName(found)
        components = pinned(connected_components(links, "a", "b")).withColumnRenamed("node", "row")
        labelled = shared.drop("component").join(components, "row", "left").withColumn("component", F.coalesce("component", "row"))
    grouped = classes.join(components, "row", "left").withColumn("component", F.coalesce("component", "row"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = grouped.join(least, "component").select("digest", "n", "component_id")
    return sets.join(ids, ["digest", "n"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
