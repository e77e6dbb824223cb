"""Measure lookups against the refined table, as the lookup service answers them.

Resolution works on the table's schema, not its rows: the available measures
are every column except the key, in schema order, and a requested name
matches a stored one when both agree after stripping surrounding white space
and lower-casing; the first match in schema order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from panelforge.functions.names import col, py_strip_lower, strip_lower


def available_measures(df: DataFrame, key: str = "Country") -> DataFrame:
    """(position, column_name) of every column except ``key``, in schema order."""
    if key not in df.columns:
        raise KeyError(f"table has no {key!r} column")
    names = [c for c in df.columns if c != key]
    schema = StructType([StructField("position", IntegerType(), False), StructField("column_name", StringType(), False)])
    return df.sparkSession.createDataFrame(list(enumerate(names)), schema)


def resolve_measure(columns: list[str], name: str | None, key: str = "Country") -> str:
    """The stored column a requested name refers to.

    Raises ValueError for a missing or empty name and for the key column,
    and KeyError (listing the available measures) when nothing matches; a
    name of only white space ends up there.
    """
    if not name:
        raise ValueError("a measure name is required")
    wanted = py_strip_lower(name)
    for c in columns:
        if py_strip_lower(c) == wanted:
            if c == key:
                raise ValueError(f"{key!r} is the key, not a measure")
            return c
    raise KeyError(f"no measure named {name!r}; available: {[c for c in columns if c != key]}")


def lookup_measure(df: DataFrame, name: str | None, key: str = "Country") -> DataFrame:
    """Key plus one loosely named measure for every row, under its stored name."""
    if key not in df.columns:
        raise KeyError(f"table has no {key!r} column")
    return df.select(col(key), col(resolve_measure(df.columns, name, key)))


# Service routes and the outcome each request gets.
MEASURE_ROUTE = "/default/all-countries-data-column"
LISTING_ROUTE = "/default/available-data-columns"
GREETING_ROUTE = "/"


def resolve_requests(requests: DataFrame, columns: list[str], key: str = "Country") -> DataFrame:
    """Outcome of every logged request: greeting, listing, missing, key_column, ok or not_found.

    ``measure`` is the stored name for ``ok`` and null otherwise. The name
    table is built from the schema (one entry per column), so matching is a
    map lookup inside the projection: no join, no shuffle, and a hot
    parameter value costs what any other does.
    """
    first = {}
    for c in columns:
        first.setdefault(py_strip_lower(c), c)
    pairs = []
    for norm, stored in first.items():
        pairs += [F.lit(norm), F.lit(stored)]
    names = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    param = F.col("column_param")
    matched = F.try_element_at(names, strip_lower(param)) if pairs else F.lit(None).cast("string")
    outcome = (
        F.when(F.col("route") == GREETING_ROUTE, F.lit("greeting"))
        .when(F.col("route") == LISTING_ROUTE, F.lit("listing"))
        .when(F.col("route") != MEASURE_ROUTE, F.lit("unknown_route"))
        .when(param.isNull() | (param == ""), F.lit("missing"))
        .when(matched.isNull(), F.lit("not_found"))
        .when(matched == F.lit(key), F.lit("key_column"))
        .otherwise(F.lit("ok"))
    )
    return requests.select(
        "request_id",
        "received_at",
        "route",
        outcome.alias("outcome"),
        F.when(outcome == "ok", matched).alias("measure"),
    )
