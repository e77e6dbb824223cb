"""Record-oriented output: one JSON object per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from panelforge.functions.names import col


def to_json_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as a JSON object keyed by the stored column names, in schema order.

    Nulls are written as ``null`` rather than dropped, and 32-bit floats are
    widened to double first so the text carries the digits a reader expects.
    With ``key`` the result also keeps that column next to the record.
    """
    fields = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, FloatType):
            c = c.cast("double")
        fields.append(c.alias(f.name))
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record")
    if key is None:
        return df.select(record)
    return df.select(col(key), record)


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write a one-column frame of JSON texts as JSON-lines files, replacing ``path``."""
    records.select(F.col(records.columns[-1]).alias("value")).write.mode("overwrite").text(path)
