"""Global order positions and exact quantiles without a single-partition window.

A window ordered over a whole table runs in one task. Instead the table is
range-partitioned and sorted (a distributed sort), each row takes Spark's
monotonically increasing id (partition index in the high bits, position in
the partition in the low bits), and a table with one row per partition
turns those ids into global 0-based positions. That table is bounded by the
number of partitions, so broadcasting it is safe at any data size.

A tie-break column spreads runs of equal keys (for example many zero
averages) over several range partitions, so one hot value cannot land in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the session's checkpoint folder and cut its lineage.

    The folder is the shared ``spark.checkpoint.dir`` of the cluster, so the
    result survives the loss of any executor.
    """
    from panelforge.plans.workspace import shared_root

    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def global_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Add ``position``: the 0-based index of each row in ascending ``order``.

    Ties in ``order`` get distinct positions in an unspecified order; add a
    tie-break column to ``order`` to make them deterministic.
    """
    ids = "__mid"
    ordered = pin(df.orderBy(*order).withColumn(ids, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(ids), _ROW_BITS)
    counts = ordered.groupBy(part.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    joined = ordered.join(F.broadcast(offsets), part == F.col("__pid"))
    pos = (F.col("__off") + F.col(ids).bitwiseAND(F.lit(_ROW_MASK))).alias(position)
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], pos)


def exact_quantiles(
    long: DataFrame,
    groups: Sequence[str],
    value: str,
    fractions: Sequence[float],
    names: Sequence[str],
    tiebreak: Column | None = None,
) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at position (n - 1) * q.

    ``long`` holds one value per row; nulls are ignored. Returns the group
    columns plus one column per name in ``names``. The groups are few, such
    as the columns of a table, while each may hold any number of values.

    The values are sorted once across the cluster and only the two neighbours
    of each wanted position are kept and interpolated, so no group is ever
    gathered in one task.
    """
    vals = long.where(F.col(value).isNotNull()).withColumn(
        "__tb", tiebreak if tiebreak is not None else F.lit(0)
    )
    order = [F.col(g) for g in groups] + [F.col(value), F.col("__tb")]
    ranked = global_positions(vals.select(*groups, value, "__tb"), order, "__pos")
    spans = ranked.groupBy(*groups).agg(F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("__n"))
    placed = ranked.join(F.broadcast(spans), on=list(groups)).withColumn("__r", F.col("__pos") - F.col("__start"))

    wanted = F.lit(False)
    picks = []
    for q, name in zip(fractions, names):
        at = (F.col("__n") - 1).cast("double") * F.lit(float(q))
        lo_i, hi_i = F.floor(at), F.ceil(at)
        wanted = wanted | (F.col("__r") == lo_i) | (F.col("__r") == hi_i)
        picks.append((name, at, lo_i, hi_i))
    near = placed.where(wanted)
    aggs = []
    for name, at, lo_i, hi_i in picks:
        lo_v = F.max(F.when(F.col("__r") == lo_i, F.col(value)))
        hi_v = F.max(F.when(F.col("__r") == hi_i, F.col(value)))
        frac = F.max(at - lo_i)
        aggs.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return near.groupBy(*groups).agg(*aggs)


def ranked_distinct(df: DataFrame, column: str, position: str = "position") -> DataFrame:
    """Distinct non-null values of ``column`` with their 0-based ascending rank."""
    values = df.select(F.col(f"`{column}`")).where(F.col(f"`{column}`").isNotNull()).distinct()
    out = global_positions(values, [F.col(f"`{column}`")], position)
    return out.select(F.col(position).cast("int").alias(position), F.col(f"`{column}`"))


def tied_positions(rows: DataFrame, groups: Sequence[str], value: str, tiebreak: Column) -> DataFrame:
    """Where each distinct value of a group stands in the group's ascending order.

    One row per group and distinct non-null value: ``first`` and ``last``, the
    0-based positions of the rows that hold it, and ``size``, the rows of the
    group. All groups are sorted at once across the cluster. ``tiebreak``
    spreads a value that many rows share over several tasks.
    """
    keys = [F.col(g) for g in groups]
    placed = global_positions(rows.where(F.col(value).isNotNull()).select(*keys, value, tiebreak.alias("__tb")), [*keys, F.col(value), F.col("__tb")], "__pos")
    ties = placed.groupBy(*groups, value).agg(F.min("__pos").alias("__lo"), F.max("__pos").alias("__hi"))
    spans = ties.groupBy(*groups).agg(F.min("__lo").alias("__start"), F.max("__hi").alias("__end"))
    return ties.join(spans, list(groups)).select(
        *groups,
        value,
        (F.col("__lo") - F.col("__start")).alias("first"),
        (F.col("__hi") - F.col("__start")).alias("last"),
        (F.col("__end") - F.col("__start") + 1).alias("size"),
    )
