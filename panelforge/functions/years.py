"""Years encoded in column names.

Panels keep time in column names: ``2013`` in a CSV export, ``y2013`` in the
landed table. These helpers recognise both spellings.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

_YEAR_NAME = re.compile(r"^y?(\d{4})$")


def year_of(name: str) -> int | None:
    """The year a column name stands for, or None when it is not a year column."""
    m = _YEAR_NAME.match(name)
    return int(m.group(1)) if m else None


def year_columns(columns: Sequence[str]) -> list[tuple[str, int]]:
    """(name, year) for every year-named column, in schema order."""
    out = []
    for c in columns:
        y = year_of(c)
        if y is not None:
            out.append((c, y))
    return out


def consecutive_years(names: Sequence[str]) -> list[int]:
    """Years of ``names``; raises ValueError unless they are consecutive years."""
    years = [year_of(n) for n in names]
    if not names or any(y is None for y in years):
        raise ValueError(f"window columns are not all year columns: {list(names)}")
    for a, b in zip(years, years[1:]):
        if b != a + 1:
            raise ValueError(f"window columns are not consecutive years: {list(names)}")
    return [int(y) for y in years if y is not None]
