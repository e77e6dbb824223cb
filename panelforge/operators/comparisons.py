"""Comparisons by rank: how two measures move together, and where a row stands in its group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.ordering import pin, tied_positions


def rank_correlations(pairs: DataFrame, group: str, x: str, y: str, min_pairs: int = 3) -> DataFrame:
    """Spearman's rank correlation of ``x`` and ``y`` per group: (group, pairs, correlation).

    Equal values share the mean of their ranks. Rows with a null side are
    left out, and so are groups with fewer than ``min_pairs`` rows. The
    correlation is null when a side has one distinct value only. Ranks come
    from one distributed sort of all groups, so a group may be of any size.
    """
    both = pin(pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(group).alias("g"), F.col(x).alias("x"), F.col(y).alias("y")))
    # Adding 0.0 turns -0.0 into 0.0, so that the two tie.
    sides = F.inline(F.array(*(F.struct(F.lit(side).alias("side"), (F.col(side) + F.lit(0.0)).alias("value")) for side in "xy")))
    places = pin(tied_positions(both.select("g", "x", "y", sides), ["g", "side"], "value", F.xxhash64("x", "y")))
    # A rank's distance from the mean rank, doubled: whole numbers, whose sums are exact.
    off = (F.col("first") + F.col("last") - F.col("size") + 1).cast("double")
    ranked = both
    for side in "xy":
        ranks = places.where(F.col("side") == side).select("g", F.col("value").alias(side), off.alias(f"d{side}"))
        ranked = ranked.join(ranks, ["g", side])
    sums = ranked.groupBy("g").agg(
        F.count("*").alias("pairs"),
        F.sum(F.col("dx") * F.col("dy")).alias("xy"),
        F.sum(F.col("dx") * F.col("dx")).alias("xx"),
        F.sum(F.col("dy") * F.col("dy")).alias("yy"),
    )
    varied = (F.col("xx") > 0) & (F.col("yy") > 0)
    correlation = F.when(varied, F.col("xy") / (F.sqrt("xx") * F.sqrt("yy")))
    return sums.where(F.col("pairs") >= min_pairs).select(F.col("g").alias(group), "pairs", correlation.alias("correlation"))


def compare_with_group(rows: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``rows`` with their group's size and mean, their value relative to it and their rank.

    Adds group_size, group_mean, relative (value / group_mean) and rank (1 +
    rows of the group with a smaller value, so ties share a rank). ``value``
    and the groups hold no nulls. No group is gathered in one task.
    """
    rows = pin(rows)
    means = rows.groupBy(*groups).agg(F.count("*").alias("group_size"), F.avg(F.col(value).cast("double")).alias("group_mean"))
    places = tied_positions(rows, groups, value, F.xxhash64(*rows.columns))
    ranks = places.select(*groups, value, (F.col("first") + 1).cast("int").alias("rank"))
    compared = rows.join(means, groups).join(ranks, [*groups, value])
    return compared.select(*rows.columns, "group_size", "group_mean", (F.col(value).cast("double") / F.col("group_mean")).alias("relative"), "rank")
