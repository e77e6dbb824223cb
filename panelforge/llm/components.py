"""Connected components of a distributed edge list, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import pinned


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable node of every node that has an edge: (node, component).

    Alternates two star contractions: every node's larger neighbours move to
    its smallest neighbour, then its smaller neighbours do. The edge list
    never grows, ends as one star per component after a logarithmic number
    of rounds, and is cut from its lineage in the shared checkpoint folder
    each round. Edges with a null end and loops are ignored; no edges give
    no rows.
    """
    a, b = F.col(left), F.col(right)
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), a.alias("a"), b.alias("b"))
    stars = pinned(pairs.where("a is not null and b is not null and a <> b").select("u", "v").distinct())
    before = _signature(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lower, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = pinned(small.unionByName(lower.select("u", F.col("m").alias("v"))).distinct())
        after = _signature(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("v").alias("node")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _signature(stars: DataFrame) -> tuple:
    mixed = F.xxhash64("u", "v")
    row = stars.agg(F.count("*"), F.sum(mixed % 1_000_000_007), F.bit_xor(mixed)).first()
    return tuple(row)
