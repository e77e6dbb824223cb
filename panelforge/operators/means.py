"""Multi-year means across the year columns of one row.

The mean runs across columns of a single row, so it is one projection with
no shuffle. By default it reproduces the historical refined averages: the
window's last year is left out, the divisor is fixed, and one missing year
makes the whole mean null (which a later fill turns into 0).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.names import col


def mean_window(years: Sequence[str], include_last: bool = False) -> list[str]:
    """The year columns a period mean covers: all but the last unless ``include_last``."""
    years = list(years)
    return years if include_last else years[:-1]


def strict_mean(columns: Sequence[Column]) -> Column:
    """Sum left to right divided by the fixed count; null when any value is null."""
    return reduce(add, columns) / F.lit(float(len(columns)))


def present_count(columns: Sequence[Column]) -> Column:
    """How many of ``columns`` are non-null."""
    return reduce(add, [F.when(c.isNotNull(), 1).otherwise(0) for c in columns])


def present_mean(columns: Sequence[Column]) -> Column:
    """Mean of the non-null values among ``columns``; null when there are none."""
    n = present_count(columns)
    total = reduce(add, [F.coalesce(c, F.lit(0.0)) for c in columns])
    return F.when(n > 0, total / n.cast("double"))


def period_mean(
    df: DataFrame,
    years: Sequence[str],
    include_last: bool = False,
    nulls: str = "propagate",
    out: str = "avg",
    count_out: str | None = None,
) -> DataFrame:
    """Add the mean of the year columns ``years`` (minus the last unless ``include_last``).

    ``nulls="propagate"`` divides by the fixed number of years and gives
    null when any year is missing; ``nulls="skip"`` averages the years that
    are present and, with ``count_out``, also adds how many there were.
    """
    cols = [col(y).cast("double") for y in mean_window(years, include_last)]
    if not cols:
        raise ValueError("period_mean needs at least one year column")
    if nulls == "propagate":
        out_df = df.withColumn(out, strict_mean(cols))
    elif nulls == "skip":
        out_df = df.withColumn(out, present_mean(cols))
    else:
        raise ValueError(f"nulls must be 'propagate' or 'skip', not {nulls!r}")
    if count_out:
        out_df = out_df.withColumn(count_out, present_count(cols))
    return out_df


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace null in ``cols`` with ``value``; NaN is left as it is (unlike ``fillna``)."""
    return df.withColumns({c: F.coalesce(col(c), F.lit(value)) for c in cols})


def narrow_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Round double measures to 32-bit floats (nearest, ties to even), once."""
    return df.withColumns({c: col(c).cast("float") for c in cols})
