"""Validation of (entity, indicator) pairs.

A panel should hold one row per entity and indicator. Real exports repeat
rows exactly and, more rarely, carry two different rows for one pair. These
operators decide per pair in a single aggregation: the smallest and the
largest whole row of a pair are equal exactly when all its rows are
identical. Spark computes both partially on the map side, so even a pair
repeated across a third of the input collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.names import col

PAIR = ("country_name", "indicator_name")


def _row_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[col(c) for c in df.columns if c not in keys])


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & col(k).isNotNull()
    return cond


def unique_rows_per_pair(df: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
    """Clean rows: one row per key pair whose rows are all identical.

    Rows with a null key are dropped, identical rows count once, and a pair
    with two or more different rows is dropped entirely. Columns and their
    order are kept. The result is hash-partitioned by the keys, so later
    per-pair windows need no further shuffle.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    lo, hi = "__lo", "__hi"
    grouped = (
        df.where(_keys_present(keys))
        .groupBy(*[col(k) for k in keys])
        .agg(F.min(_row_struct(df, keys)).alias(lo), F.max(_row_struct(df, keys)).alias(hi))
    )
    kept = grouped.where(F.col(lo).eqNullSafe(F.col(hi)))
    return kept.select(*[col(k) for k in keys], *[F.col(lo).getField(c).alias(c) for c in others]).select(
        *[col(c) for c in df.columns]
    )


def conflicting_pairs(df: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
    """Key pairs (non-null) that carry two or more different rows."""
    keys = list(keys)
    row = _row_struct(df, keys)
    return (
        df.where(_keys_present(keys))
        .groupBy(*[col(k) for k in keys])
        .agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
        .where(~F.col("__lo").eqNullSafe(F.col("__hi")))
        .select(*[col(k) for k in keys])
    )


def held_back_rows(df: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
    """Rows a refine step must hold back, one per distinct row, with reason and copies.

    ``reason`` is ``null_country`` when the first key is null, else
    ``conflicting_pair`` when the pair has two or more different rows.
    ``copies`` counts the identical input rows a result row stands for.
    """
    keys = list(keys)
    flagged = df.join(
        conflicting_pairs(df, keys).withColumn("__conflict", F.lit(True)), on=keys, how="left"
    ).select(*[col(c) for c in df.columns], "__conflict")
    reason = (
        F.when(col(keys[0]).isNull(), F.lit("null_country"))
        .when(F.col("__conflict"), F.lit("conflicting_pair"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy(*[col(c) for c in df.columns], F.col("reason"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (non-null) that occur in more than one row, with row and distinct-row counts.

    ``distinct_rows`` compares all columns with nulls equal; ``conflicting``
    is true when the copies are not all identical. Identical rows are
    combined on the map side first, so hot duplicates stay cheap.
    """
    keys = list(keys)
    per_row = df.where(_keys_present(keys)).groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(*[col(k) for k in keys])
        .agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )
