"""Readers for raw wide panels.

Two spellings of the same raw panel exist: the landed table names its year
columns ``y1995`` ... ``y2024`` and its keys ``country_name`` and so on; the
CSV inside a release archive names them ``1995`` and ``Country Name``. Both
readers return the same shape: snake-case keys and bare-year column names,
with every cell kept as raw text until a later step parses it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelforge.functions.names import col
from panelforge.functions.years import year_of

_WORD_GAP = re.compile(r"\s+")


def standardize_year_names(df: DataFrame) -> DataFrame:
    """Rename ``y2013``-style columns to ``2013``; other columns keep their names."""
    out = []
    for c in df.columns:
        y = year_of(c)
        out.append(col(c).alias(str(y)) if y is not None and c != str(y) else col(c))
    return df.select(*out)


def snake_key(name: str) -> str:
    """``Country Name`` -> ``country_name``; year and unnamed columns unchanged."""
    if year_of(name) is not None or not name.strip():
        return name
    return _WORD_GAP.sub("_", name.strip()).lower()


def read_panel_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV panel with a header row.

    Fields are quoted with doubled quotes inside (``escape='"'``), so names
    holding commas and quotes stay in one field. Without ``schema`` every
    column is read as text: no inference pass over the file, and year cells
    are parsed later by the window step, which turns junk such as ``..``
    into null instead of failing or silently retyping a whole column.
    A trailing comma on every line yields an unnamed last column (``_cN``).
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", "false")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    df = reader.csv(path)
    return df.select(*[col(c).alias(snake_key(c)) for c in df.columns])
