"""Column expressions shared by the operators."""

from panelforge.functions.cells import DECIMAL_TEXT, parse_decimal, to_number
from panelforge.functions.names import col, normalize_spacing, quote, strip_lower
from panelforge.functions.years import consecutive_years, year_columns, year_of

__all__ = [
    "DECIMAL_TEXT",
    "col",
    "consecutive_years",
    "normalize_spacing",
    "parse_decimal",
    "quote",
    "strip_lower",
    "to_number",
    "year_columns",
    "year_of",
]
