"""Nearest neighbours by largest inner product, searched shard by shard along a graph or exactly."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm import vector_graph
from panelforge.llm.common import pinned

#: Vectors of one shard, queries searched in one task, and queries scored at a time.
SHARD_VECTORS, QUERY_BLOCK, SCORED = 8192, 16_384, 256


def _searched(index: pd.DataFrame, queries: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """Nearest vectors of one shard for one block of queries, each compared with the whole shard."""
    if index.empty or queries.empty:
        return pd.DataFrame(columns=["query_id", "ids", "score"], dtype=object)
    # In the order of their smallest keys, so that of equal scores the first ones stay.
    index = index.iloc[index["ids"].str[0].argsort()]
    vectors, asked = np.stack(index["vector"].to_numpy()), np.stack(queries["vector"].to_numpy())
    ids, wanted, found = index["ids"].to_numpy(), min(nearest + 1, len(index)), []
    for at in range(0, len(asked), SCORED):
        scores = asked[at : at + SCORED] @ vectors.T
        scores[~np.isfinite(scores)] = -np.inf
        least = np.partition(scores, -wanted, axis=1)[:, -wanted, None]
        above, level = scores > least, scores == least
        level &= level.cumsum(axis=1) <= wanted - above.sum(axis=1, keepdims=True)
        rows, places = np.nonzero((above | level) & np.isfinite(scores))
        found.append(pd.DataFrame({"query_id": queries["id"].to_numpy()[at + rows], "ids": ids[places], "score": scores[rows, places]}))
    return pd.concat(found)


def _linked(shard: pd.DataFrame) -> pd.DataFrame:
    """A shard's vectors in the order of their smallest keys, with their links and whether walks start there."""
    shard = shard.iloc[shard["ids"].str[0].argsort()].reset_index(drop=True)
    links, starts = vector_graph.build(np.stack(shard["vector"].to_numpy()))
    return shard.assign(place=shard.index, start=shard.index.isin(starts), links=list(links))


def _walked(index: pd.DataFrame, queries: pd.DataFrame, nearest: int, beam: int) -> pd.DataFrame:
    """Nearest vectors of one shard for one block of queries, found along the shard's links."""
    if index.empty or queries.empty:
        return pd.DataFrame(columns=["query_id", "ids", "score"], dtype=object)
    index = index.sort_values("place")
    vectors, asked, links = (np.stack(c.to_numpy()) for c in (index["vector"], queries["vector"], index["links"]))
    query, place, score = vector_graph.search(vectors, links, np.flatnonzero(index["start"]), asked, nearest + 1, beam)
    return pd.DataFrame({"query_id": queries["id"].to_numpy()[query], "ids": index["ids"].to_numpy()[place], "score": score})


def nearest_vectors(
    table: DataFrame, queries: DataFrame, nearest: int = 20, key: str = "vec_id", vector: str = "embedding", beam: int | None = None
) -> DataFrame:
    """The ``nearest`` rows of ``table`` for each query: (query_id, rank, key, score).

    Nearness is the inner product in double precision; ties go to the smaller
    key, and a query's own row is left out. ``queries`` has the same columns as
    ``table``. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do rows without a key. Vectors are compared
    with those of the same number of components only.

    Equal vectors are one node that carries its ``nearest + 1`` smallest keys,
    all that a query can need. Nodes are dealt into shards of bounded size.
    With a ``beam``, each shard gets a graph of links between its vectors, and
    a query follows them, keeping the best ``beam`` vectors that it has seen: a
    wider beam finds more of the nearest ones. Without one, every query is
    compared with all nodes of each shard, which misses nothing and serves to
    measure what a beam finds.
    """

    def usable(df: DataFrame) -> DataFrame:
        own = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        plain = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return own.where(F.col("id").isNotNull() & plain & F.exists("vector", lambda x: x != 0))

    first = Window.partitionBy("vector").orderBy("id")
    own = usable(table)
    nodes = pinned(
        own.withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= nearest + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    nodes = nodes.withColumn("length", F.size("vector"))
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    asked = usable(queries).withColumn("length", F.size("vector"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    placed = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    columns, search = "ids array<long>, vector array<double>, length int, shard long", partial(_searched, nearest=nearest)
    if beam:
        # A number of partitions of its own: shards are small but take long, and would be put together by their size.
        placed = placed.repartition(2 * shards, "length", "shard")
        placed = pinned(placed.groupBy("length", "shard").applyInPandas(_linked, f"{columns}, place long, start boolean, links array<int>"))
        search = partial(_walked, nearest=nearest, beam=beam)
    sent = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    left = placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    right = sent.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    parts = ["length", "shard", "block"]
    left, right = (side.repartition(2 * shards * blocks, *parts) for side in (left, right))
    found = (
        left.groupBy(*parts)
        .cogroup(right.groupBy(*parts))
        .applyInPandas(lambda index, asked: search(index, asked), "query_id long, ids array<long>, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (
        found.select("query_id", F.explode("ids").alias(key), "score")
        .where(F.col(key) != F.col("query_id"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", key, "score")
    )
