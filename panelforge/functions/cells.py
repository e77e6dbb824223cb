"""Parsing of raw panel cells.

Raw cells are text as the statistics office exports it: a decimal number,
``..`` for a missing value, other junk, or null. Only text that reads as a
plain decimal number becomes a value; everything else is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from panelforge.functions.names import col

# A plain decimal number: optional sign, digits with an optional fraction, or
# a bare fraction. No exponent, no NaN or Infinity, surrounding blanks allowed.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def parse_decimal(text: Column) -> Column:
    """Double value of a text cell, or null when the text is not a decimal number."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def to_number(df: DataFrame, name: str) -> Column:
    """Cell ``name`` of ``df`` as a double, whatever type the source gave it.

    Text is parsed with :func:`parse_decimal`; numeric columns are widened;
    any other type (for example a column inferred as something exotic) is
    read through its text form.
    """
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, NumericType):
        return c.cast("double")
    if isinstance(dtype, StringType):
        return parse_decimal(c)
    return parse_decimal(c.cast("string"))
