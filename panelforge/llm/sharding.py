"""Stable placement of records on weighted shards by rendezvous hashing, DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.common import pinned

#: Groups in which the rows of one shard are numbered side by side.
SLOT_GROUPS = 1024
#: Parts into which the rows of one key and text are dealt before they are numbered.
KEY_PARTS = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard 0..n-1 of a key: the one whose weighted hash with the key wins.

    A shard's bid depends on the key and its own number only, so a further
    shard takes keys only into itself, and a shard's share of the keys is its
    share of the weights. Null keys share one shard.
    """
    name = F.coalesce(key.cast("string"), F.lit(""))
    bids = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            continue
        uniform = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        bids.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("bid"), F.lit(shard).alias("shard")))
    if not bids:
        raise ValueError("no shard has a positive weight")
    return F.array_min(F.array(*bids))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row on a shard: (key, size, text_crc32, shard, slot, grown_shard).

    ``size`` is the text's UTF-8 length plus one and ``text_crc32`` its
    checksum (a null text counts as empty). ``grown_shard`` is the row's
    shard if one more shard of average weight joined. ``slot`` numbers the
    rows of a shard from 0 without gaps: rows are dealt into groups by their
    hash, groups are counted, and each group is numbered from the sum of the
    groups before it, so no shard is ever sorted in one task. Repeated keys
    share a shard and have slots of their own; their rows are spread over many
    groups, and the dealing is kept in the shared checkpoint folder so that
    counting and numbering see the same groups.
    """
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), grown).alias("grown_shard"),
        F.pmod(F.monotonically_increasing_id(), F.lit(KEY_PARTS)).alias("part"),
    )
    group = F.pmod(F.xxhash64("key", "text_crc32", "part"), F.lit(SLOT_GROUPS))
    rows = pinned(rows.withColumn("group", group).drop("part"))
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        rows.groupBy("shard", "group")
        .agg(F.count("*").alias("n"))
        .select("shard", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    within = Window.partitionBy("shard", "group").orderBy("key", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(firsts), ["shard", "group"])
        .select(
            F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard"
        )
    )
