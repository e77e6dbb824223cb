"""Selecting the study window of year columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelforge.functions.cells import to_number
from panelforge.functions.names import col
from panelforge.functions.years import consecutive_years


def window_columns(columns: Sequence[str], n: int = 11, skip_last: int = 1) -> list[str]:
    """The ``n`` column names that end ``skip_last`` columns before the last one."""
    end = len(columns) - skip_last
    if n <= 0 or end - n < 0:
        raise ValueError(f"cannot take {n} columns ending {skip_last} before the last of {len(columns)}")
    return list(columns[end - n:end])


def select_periods(
    df: DataFrame,
    key_positions: Sequence[int] = (0, 2),
    n: int = 11,
    skip_last: int = 1,
) -> DataFrame:
    """Keep the key columns and a positional window of year columns, parsed as doubles.

    The window is positional: the ``n`` columns that end ``skip_last``
    columns before the last one, whatever the last column holds (a year
    that is mostly unpublished, or the unnamed column a trailing comma
    adds). The chosen names must be consecutive years, else ValueError is
    raised before any data is read. Year columns come out named by their
    bare year; each cell becomes a double, junk text and null become null.
    """
    cols = df.columns
    keys = [cols[i] for i in key_positions]
    window = window_columns(cols, n, skip_last)
    years = consecutive_years(window)
    return df.select(
        *[col(k) for k in keys],
        *[to_number(df, c).alias(str(y)) for c, y in zip(window, years)],
    )
