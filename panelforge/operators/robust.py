"""Robust group means by iterative three-sigma trimming.

Each round computes, per group, the mean and sample deviation of the values
still kept and drops the values farther than ``k`` deviations from the mean,
until a round drops nothing, all kept values are equal, or fewer than
``min_values`` remain.

Because every round keeps the values inside an interval, the kept set after
any number of rounds is the input restricted to the intersection of those
intervals. So the values are read as they are and never rewritten; a round is one
distributed aggregation over ``values JOIN bounds`` (the bounds table has one
row per still-active group), followed by a small state update. A group that
holds a third of all values is aggregated partially on every map task like
any other. The values are cached (they are read once per round and are cheap
to recompute from their short lineage if an executor is lost), and the state
is checkpointed every round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.names import col
from panelforge.operators.ordering import pin


def trimmed_means(values: DataFrame, group: str, value: str, k: float = 3.0, min_values: int = 3) -> DataFrame:
    """Per group with at least ``min_values`` values: n_all, n_kept, rounds, mean, std.

    ``rounds`` counts the rounds that dropped something. The loop has no cap
    on rounds: every continuing round drops at least one value, so it ends.
    """
    vals = (
        values.select(col(group).alias("g"), col(value).cast("double").alias("v"))
        .where(F.col("v").isNotNull())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return _trim_rounds(vals, k, min_values).withColumnRenamed("g", group)
    finally:
        vals.unpersist()


def _trim_rounds(vals: DataFrame, k: float, min_values: int) -> DataFrame:
    counts = vals.groupBy("g").agg(F.count(F.lit(1)).alias("n_all")).where(F.col("n_all") >= min_values)
    state = pin(
        counts.select(
            "g",
            "n_all",
            F.lit(float("-inf")).alias("lo"),
            F.lit(float("inf")).alias("hi"),
            F.lit(None).cast("bigint").alias("prev_n"),
            F.lit(0).alias("rounds"),
            F.lit(False).alias("done"),
            F.lit(None).cast("bigint").alias("n_kept"),
            F.lit(None).cast("double").alias("mean"),
            F.lit(None).cast("double").alias("std"),
        )
    )
    while state.where(~F.col("done")).limit(1).count() > 0:
        active = state.where(~F.col("done"))
        kept = vals.join(active.select("g", "lo", "hi"), "g").where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        stats = kept.groupBy("g").agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("v").alias("m"),
            F.stddev_samp("v").alias("s"),
            F.min("v").alias("least"),
            F.max("v").alias("most"),
        )
        # The computed mean of equal values may miss them by a rounding error.
        equal = F.col("least") == F.col("most")
        stats = stats.withColumn("m", F.when(equal, F.col("least")).otherwise(F.col("m"))).withColumn(
            "s", F.when(equal & (F.col("n") > 1), 0.0).otherwise(F.col("s"))
        )
        step = active.drop("n_kept", "mean", "std").join(stats, "g", "left").withColumn("n", F.coalesce("n", F.lit(0)))
        dropped_before = F.col("prev_n").isNotNull() & (F.col("n") < F.col("prev_n"))
        stop = (F.col("prev_n").isNotNull() & (F.col("n") == F.col("prev_n"))) | (F.col("n") < min_values)
        stop = stop | F.coalesce(equal, F.lit(False))
        spread = F.lit(k) * F.col("s")
        updated = step.select(
            "g",
            "n_all",
            F.when(stop, F.col("lo")).otherwise(F.greatest(F.col("lo"), F.col("m") - spread)).alias("lo"),
            F.when(stop, F.col("hi")).otherwise(F.least(F.col("hi"), F.col("m") + spread)).alias("hi"),
            F.col("n").cast("bigint").alias("prev_n"),
            (F.col("rounds") + F.when(dropped_before, 1).otherwise(0)).alias("rounds"),
            stop.alias("done"),
            F.when(stop, F.col("n")).cast("bigint").alias("n_kept"),
            F.when(stop, F.col("m")).alias("mean"),
            F.when(stop, F.col("s")).alias("std"),
        )
        state = pin(state.where(F.col("done")).unionByName(updated))
    return state.select(
        "g",
        F.col("n_all").cast("bigint"),
        F.col("n_kept").cast("bigint"),
        F.col("rounds").cast("int"),
        "mean",
        "std",
    )
