"""Near-duplicate groups of documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import pinned, text_bytes
from panelforge.llm.components import connected_components

BITS = 64
#: Shingles whose bits are counted at once, so that a huge text needs little memory.
BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A bit is set when
    it is set in more than half of the shingles' XXH64 hashes (seed 42). A
    text shorter than one shingle counts as one; a text without words is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda total, size: total + 1 + size))
    last = ends[shingle_words - 1 :] or ends[-1:]
    starts = [0, *(end + 1 for end in ends[: len(last) - 1])]
    set_bits = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(last), BLOCK):
        spans = zip(starts[at : at + BLOCK], last[at : at + BLOCK], strict=True)
        hashes = np.frombuffer(b"".join([digest(joined[s:e], 42) for s, e in spans]), dtype=np.uint8)
        set_bits += np.unpackbits(hashes.reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(last)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of every document; a null text has fingerprint 0."""
    schema = pa.schema([("id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], schema=schema)

    rows = docs.select(F.col(key).cast("long").alias("id"), text_bytes(text).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


class BKTree:
    """Fingerprints as a tree whose children are keyed by their Hamming distance to the parent."""

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        self.child = np.full((len(prints), BITS + 1), -1, dtype=np.int32)
        rest = np.arange(1, len(prints))
        parent = np.zeros(len(rest), dtype=np.int64)
        while len(rest):
            distance = np.bitwise_count(prints[rest] ^ prints[parent])
            edges, first = np.unique(parent * (BITS + 1) + distance, return_index=True)
            self.child.ravel()[edges] = rest[first]
            waiting = np.ones(len(rest), dtype=bool)
            waiting[first] = False
            parent = self.child[parent, distance][waiting].astype(np.int64)
            rest = rest[waiting]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, node) index pairs within ``radius`` bits, level by level.

        By the triangle inequality only the edges within ``radius`` of the
        query's distance to a node can lead to a match.
        """
        query = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int64)
        while len(query):
            distance = np.bitwise_count(queries[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            steps = []
            for edge in range(-radius, radius + 1):
                to = distance + edge
                inside = (to >= 0) & (to <= BITS)
                found = self.child[node[inside], to[inside]]
                steps.append((query[inside][found >= 0], found[found >= 0]))
            query = np.concatenate([q for q, _ in steps])
            node = np.concatenate([n for _, n in steps]).astype(np.int64)


def _merge(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``left`` and ``right``; each group keeps its smallest index."""
    while True:
        a, b = label[left], label[right]
        if (a == b).all():
            return label
        least = np.minimum(a, b)
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        while (label[label] != label).any():
            label = label[label]


def _linked(shard: pd.DataFrame, radius: int) -> pd.DataFrame:
    shard = shard.sort_values("owner", ignore_index=True)
    prints = shard["fingerprint"].to_numpy().view(np.uint64)
    tree, label = BKTree(prints), np.arange(len(prints))
    for at in range(0, len(prints), 2048):
        for query, node in tree.within(prints[at : at + 2048], radius):
            label = _merge(label, query + at, node)
    owner = shard["owner"].to_numpy()
    moved = label != np.arange(len(label))
    return pd.DataFrame({"owner": owner[moved], "linked": owner[label[moved]]})


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    key: str = "doc_id",
    text: str = "text",
    tree_size: int = 16_384,
) -> DataFrame:
    """Group of every document: (key, fingerprint, component_id).

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest key reachable over links, the
    document's own included.

    Equal fingerprints are one tree node, owned by their smallest key. Two
    fingerprints within ``max_bits`` bits agree in one of ``max_bits + 1``
    bit blocks, so each block value names the shard in which they meet. Every
    shard grows a BK-tree and sends all its fingerprints through it; a shard
    of more than ``tree_size`` fingerprints is split into parts that meet
    pair by pair. A shard reports a star per local group, never all pairs,
    and the stars are joined across shards as connected components.

    Null and empty texts have fingerprint 0 and link like any other. Rows
    that repeat a key stay in one group. Rows with a null key keep their
    fingerprint and get the group of their fingerprint (null if no other row
    has a key in it). An empty table gives no rows; other columns are ignored.
    """
    prints = pinned(fingerprints(docs, shingle_words, key, text))
    owners = prints.groupBy("fingerprint").agg(F.min("id").alias("owner")).where("owner is not null")
    nodes = pinned(owners)
    shards = max(1, -(-nodes.count() // (tree_size // 2)))
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = F.array(
        *(
            F.struct(
                F.lit(i).alias("block"),
                F.pmod(
                    F.xxhash64(F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << (hi - lo)) - 1)), F.lit(shards)
                ).alias("shard"),
            )
            for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))
        )
    )
    placed = nodes.select("fingerprint", "owner", F.inline(blocks))
    parts = placed.groupBy("block", "shard").agg(F.ceil(F.count("*") / tree_size).cast("long").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts"))
    met = (
        placed.join(parts, ["block", "shard"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("block", "shard", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"), "fingerprint", "owner")
    )
    links = met.groupBy("block", "shard", "lo", "hi").applyInPandas(
        lambda group: _linked(group, max_bits), "owner long, linked long"
    )
    groups = connected_components(links, "owner", "linked").withColumnRenamed("node", "owner")
    labelled = nodes.join(groups, "owner", "left").select("fingerprint", F.coalesce("component", "owner").alias("component_id"))
    return prints.join(labelled, "fingerprint", "left").select(F.col("id").alias(key), "fingerprint", "component_id")
