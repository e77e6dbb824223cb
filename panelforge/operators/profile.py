"""Data profile of a table: shape, column listing, descriptive statistics.

Every statistic is a distributed aggregate over a long (column, value) view
of the table; nothing is collected. Exact quartiles use a cluster-wide sort
(:func:`panelforge.operators.ordering.exact_quantiles`) rather than an
aggregate that would hold a whole column in one task. Result tables have
one row per column of the profiled table, so they are schema-sized.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from panelforge.functions.names import col, quote
from panelforge.operators.ordering import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("p25", "p50", "p75")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Project the ``numeric`` or the ``categorical`` (text) columns, in schema order.

    Having none of the kind yields a frame with no columns, not an error.
    """
    if kind == "numeric":
        names = numeric_columns(df)
    elif kind == "categorical":
        names = string_columns(df)
    else:
        raise ValueError(f"kind must be 'numeric' or 'categorical', not {kind!r}")
    return df.select(*[col(c) for c in names])


def _columns_frame(df: DataFrame, names: list[str]) -> DataFrame:
    """(position, column_name, data_type) for the given columns: schema metadata only."""
    index = {f.name: i for i, f in enumerate(df.schema.fields)}
    rows = [(index[n], n, df.schema[n].dataType.simpleString()) for n in names]
    schema = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("column_name", StringType(), False),
            StructField("data_type", StringType(), False),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def _long(
    df: DataFrame, names: list[str], value: Callable[[Column], Column], tiebreak: bool = False
) -> DataFrame:
    """One row per (row, column): position, column_name and ``value(column)``.

    With ``tiebreak`` a hash of the whole row is kept beside the cell, so a
    later sort can spread runs of equal values over several partitions.
    """
    index = {f.name: i for i, f in enumerate(df.schema.fields)}
    cells = [
        F.struct(F.lit(index[n]).alias("position"), F.lit(n).alias("column_name"), value(col(n)).alias("value"))
        for n in names
    ]
    extra = [F.xxhash64(*[col(c) for c in df.columns]).alias("__tb")] if tiebreak else []
    exploded = df.select(F.explode(F.array(*cells)).alias("__cell"), *extra)
    return exploded.select("__cell.*", *(["__tb"] if tiebreak else []))


def _as_double(c: Column) -> Column:
    d = c.cast("double")
    return F.nanvl(d, F.lit(None).cast("double"))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count and column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def _column_counts(df: DataFrame) -> DataFrame:
    """One aggregation: per column position, name, type and non-null count, plus the row count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(col(c)).alias(f"__n{i}") for i, c in enumerate(df.columns)],
    )
    cells = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__n{i}").cast("bigint").alias("non_null"),
            F.col("__rows").cast("bigint").alias("table_rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*cells)))


def column_info(df: DataFrame) -> DataFrame:
    """Per column in schema order: position, column_name, data_type, non_null."""
    return _column_counts(df).drop("table_rows")


def describe_numeric(df: DataFrame) -> DataFrame:
    """Per numeric column: count, mean, std (sample), min, interpolated quartiles, max.

    Values are widened to double and NaN counts as missing. All statistics
    are null for a column without values; std is null below two values.
    """
    names = numeric_columns(df)
    base = _columns_frame(df, names).drop("data_type")
    if not names:
        return _empty_numeric(df)
    long = _long(df, names, _as_double, tiebreak=True)
    stats = long.groupBy("position", "column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(
        long, ["position", "column_name"], "value", QUARTILES, QUARTILE_NAMES, tiebreak=F.col("__tb")
    )
    out = base.join(stats, ["position", "column_name"], "left").join(quart, ["position", "column_name"], "left")
    return out.select(
        "position",
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.when(F.col("count") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        "min",
        *QUARTILE_NAMES,
        "max",
    )


def _empty_numeric(df: DataFrame) -> DataFrame:
    schema = StructType(
        [StructField("position", IntegerType()), StructField("column_name", StringType()), StructField("count", LongType())]
        + [StructField(n, DoubleType()) for n in ("mean", "std", "min", *QUARTILE_NAMES, "max")]
    )
    return df.sparkSession.createDataFrame([], schema)


def describe_categorical(df: DataFrame) -> DataFrame:
    """Per text column: count, unique, top (most frequent, ties to the smallest), freq.

    Values compare as exact text. Counting runs per (column, value) with
    map-side combine first, so a value repeated in a third of the rows is
    reduced before the shuffle.
    """
    names = string_columns(df)
    base = _columns_frame(df, names).drop("data_type")
    long = _long(df, names, lambda c: c)
    per_value = long.where(F.col("value").isNotNull()).groupBy("position", "column_name", "value").agg(
        F.count(F.lit(1)).alias("__c")
    )
    per_column = per_value.groupBy("position", "column_name").agg(
        F.sum("__c").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("__c")).alias("k"), F.col("value").alias("v"))).alias("__top"),
    )
    out = base.join(per_column, ["position", "column_name"], "left")
    return out.select(
        "position",
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        F.col("__top.v").alias("top"),
        (-F.col("__top.k")).cast("bigint").alias("freq"),
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Per column: distinct non-null values (NaN counts as missing) and whether more than one.

    ``more_than_one`` is the guard a line chart needs.
    """
    numeric = numeric_columns(df)
    other = [c for c in df.columns if c not in numeric]
    parts = []
    if numeric:
        parts.append(_distinct_of(_long(df, numeric, _as_double)))
    if other:
        parts.append(_distinct_of(_long(df, other, lambda c: c.cast("string"))))
    base = _columns_frame(df, df.columns).drop("data_type")
    if not parts:
        return base.withColumn("distinct_values", F.lit(0).cast("bigint")).withColumn("more_than_one", F.lit(False))
    counted = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    out = base.join(counted, ["position", "column_name"], "left")
    dv = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
    return out.select("position", "column_name", dv.alias("distinct_values"), (dv > 1).alias("more_than_one"))


def _distinct_of(long: DataFrame) -> DataFrame:
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("position", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("__c"))
        .groupBy("position", "column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )


def profile(df: DataFrame) -> DataFrame:
    """The dashboard profile in one table, one row per column.

    position, column_name, data_type, table_rows, non_null, distinct_values;
    for numeric columns mean, std, min, p25, p50, p75, max; for text
    columns top and top_freq. Pin ``df`` first (it is read by several
    aggregations).
    """
    info = _column_counts(df)
    distinct = distinct_counts(df).select("position", "distinct_values")
    numeric = describe_numeric(df).drop("column_name", "count")
    text = describe_categorical(df).select("position", "top", F.col("freq").alias("top_freq"))
    out = (
        info.join(distinct, "position", "left")
        .join(numeric, "position", "left")
        .join(text, "position", "left")
    )
    return out.select(
        "position",
        "column_name",
        "data_type",
        "table_rows",
        "non_null",
        "distinct_values",
        "mean",
        "std",
        "min",
        *QUARTILE_NAMES,
        "max",
        "top",
        "top_freq",
    )


def approx_quartiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per numeric column with values (relative rank error 1/accuracy).

    Each returned value is one of the column's values. Uses Spark's
    mergeable quantile sketch, so memory per column is bounded by
    ``accuracy`` whatever the row count.
    """
    names = numeric_columns(df)
    if not names:
        schema = "column_name string, p25 double, p50 double, p75 double"
        return df.sparkSession.createDataFrame([], schema)
    long = _long(df, names, _as_double).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    return long.groupBy("column_name").agg(q.alias("__q")).select(
        "column_name", *[F.col("__q")[i].alias(n) for i, n in enumerate(QUARTILE_NAMES)]
    )



def chart_series(df: DataFrame, key: str, measure: str | None = None, kind: str = "bar") -> DataFrame:
    """The data behind a chart of one numeric column: key and measure, ordered by key.

    ``measure`` defaults to the first numeric column. A line chart needs
    more than one distinct value; when the column has fewer, the result is
    empty, while a bar chart always gets every row. Rows are ordered by the
    key, not by storage position, so the x axis is stable across runs.
    """
    if measure is None:
        names = [c for c in numeric_columns(df) if c != key]
        if not names:
            raise ValueError("the table has no numeric column to chart")
        measure = names[0]
    if kind not in ("bar", "line"):
        raise ValueError(f"kind must be 'bar' or 'line', not {kind!r}")
    out = df.select(col(key), col(measure))
    if kind == "line":
        distinct = out.select(_as_double(col(measure)).alias("v")).where(F.col("v").isNotNull()).distinct()
        if distinct.limit(2).count() < 2:
            return out.where(F.lit(False))
    return out.orderBy(col(key))


def line_series(df: DataFrame, key: str) -> DataFrame:
    """(measure, key, value) of every 32-bit float column with more than one distinct value, in column order."""
    names = [f.name for f in df.schema.fields if f.dataType.simpleString() == "float"]
    counts = df.agg(F.lit(0), *(F.count_distinct(col(n)) for n in names)).first()[1:]
    varied = [n for n, count in zip(names, counts, strict=True) if count > 1]
    schema = f"measure string, {quote(key)} string, value float"
    if not varied:
        return df.sparkSession.createDataFrame([], schema)
    cells = F.array(*(F.struct(F.lit(i).alias("at"), F.lit(n).alias("measure"), col(n).alias("value")) for i, n in enumerate(varied)))
    return df.select(col(key), F.inline(cells)).orderBy("at", col(key)).select("measure", col(key), "value")
