"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.plans.workspace import shared_root


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def text_bytes(column: str) -> Column:
    """The UTF-8 bytes of a text column; null counts as the empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def bounded_floor(counts: DataFrame, column: str, most: int) -> int:
    """Smallest count floor that at most ``most`` rows of ``counts`` reach.

    Rows are binned by the logarithm of their count, so only a few hundred
    bins reach the driver whatever the number of rows.
    """
    size = F.floor(F.log2(F.col(column).cast("double")) * 8).cast("int")
    bins = counts.groupBy(size.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("least")).collect()
    floor, kept = 0, 0
    for row in sorted(bins, key=lambda r: -r["bin"]):
        kept += row["n"]
        if kept > most:
            return floor or row["least"] + 1
        floor = row["least"]
    return floor
