"""Row filters, orderings and unions over panels and refined tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.names import col, col_or_null


def filter_indicators(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``names`` exactly; null never matches.

    Case, white space and punctuation matter, so variant spellings are
    dropped. The ``IN`` predicate is pushed into the scan.
    """
    return df.where(col(column).isin(list(names)))


def entity_slice(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """All rows of one entity, matched exactly; no rows for a null ``value``."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(col(column) == F.lit(value))


def below_threshold(df: DataFrame, key: str, measure: str, limit: float) -> DataFrame:
    """Key and measure of the rows whose measure is strictly below ``limit``.

    The comparison runs on the stored type, so a 32-bit average that rounded
    up to the limit no longer qualifies. A measure absent from the table
    gives no rows.
    """
    m = col_or_null(df, measure)
    return df.where(m < F.lit(limit)).select(col(key), m.alias(measure))


def sort_panel(df: DataFrame, *by: str | Column) -> DataFrame:
    """Rows in ascending binary order of ``by``, nulls first."""
    return df.orderBy(*[col(b).asc_nulls_first() if isinstance(b, str) else b for b in by])


def preview(df: DataFrame, n: int = 5, by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``by`` the first ``n`` in that order (a top-k)."""
    if by:
        return df.orderBy(*[col(b) for b in by]).limit(n)
    return df.limit(n)


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Positional UNION ALL of frames with one schema; duplicates are kept."""
    if not dfs:
        raise ValueError("append_rows needs at least one frame")
    return reduce(DataFrame.union, dfs)
