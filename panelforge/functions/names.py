"""Column-name quoting and loose text matching.

Panel column names hold spaces, commas, parentheses and dots, and some are
bare digits, so every name goes through :func:`quote` before Spark parses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (spaces, tabs,
# no-break spaces and the like).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def quote(name: str) -> str:
    """Backtick-quote a column name so any character survives the parser."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference that is safe for any stored name."""
    return F.col(quote(name))


def col_or_null(df, name: str, dtype: str = "float") -> Column:
    """Column ``name`` of ``df``, or a typed null when the column is absent.

    Refined tables only hold a measure for indicators present in the data;
    a query about an absent one then sees no values instead of failing.
    """
    return col(name) if name in df.columns else F.lit(None).cast(dtype)


def strip_lower(text: Column) -> Column:
    """Strip surrounding white space and lower-case, as loose lookups compare names."""
    return F.lower(F.regexp_replace(text, _EDGE_SPACE, ""))


def normalize_spacing(text: Column) -> Column:
    """Lower-case, strip, and collapse inner runs of white space to one space."""
    return F.regexp_replace(strip_lower(text), _INNER_SPACE, " ")


def py_strip_lower(name: str) -> str:
    """Driver-side twin of :func:`strip_lower` for schema names."""
    return name.strip().lower()


def py_normalize_spacing(name: str) -> str:
    """Driver-side twin of :func:`normalize_spacing` for constant names."""
    return " ".join(name.split()).lower()
