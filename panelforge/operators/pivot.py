"""Pivoting long (entity, indicator) rows into one row per entity.

Spark's ``groupBy().pivot()`` plans two aggregations; a conditional
aggregate per indicator name (``max(when(indicator = name, value))``) does
the same in one, with map-side partial aggregation, so the whole reduction
is scan -> partial aggregate -> one exchange -> final aggregate, whatever
the number of entities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.names import col
from panelforge.operators.means import mean_window, strict_mean

MEASURE_PREFIX = "Avg "


def distinct_names(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of a low-cardinality column, ascending, on the driver.

    Only for columns whose values are a closed catalogue (indicator names
    after the study filter): the result fixes an output schema.
    """
    rows = df.select(col(column)).where(col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def pivot_indicators(
    df: DataFrame,
    key: str,
    indicator: str,
    value: str,
    names: Sequence[str],
    key_alias: str = "Country",
    prefix: str = MEASURE_PREFIX,
) -> DataFrame:
    """One row per ``key`` and one column ``prefix + name`` per indicator, placed by name.

    A missing (key, indicator) pair gives null; a repeated pair or a null
    key fails the job with a clear message instead of shifting values.
    """
    aggs = []
    for name in names:
        hit = col(indicator) == F.lit(name)
        aggs.append(
            F.when(F.count_if(hit) > 1, F.raise_error(F.lit(f"repeated pair for indicator {name!r}")))
            .otherwise(F.max(F.when(hit, col(value))))
            .alias(prefix + name)
        )
    out = df.where(col(indicator).isin(list(names))).groupBy(col(key)).agg(*aggs)
    guarded = F.when(col(key).isNull(), F.raise_error(F.lit(f"null {key} cannot be pivoted"))).otherwise(col(key))
    return out.select(guarded.alias(key_alias), *[col(prefix + n) for n in names])


def refine_averages(
    trusted: DataFrame,
    names: Sequence[str],
    years: Sequence[str],
    key: str = "country_name",
    indicator: str = "indicator_name",
    key_alias: str = "Country",
    prefix: str = MEASURE_PREFIX,
    fill: float | None = 0.0,
    include_last: bool = False,
) -> DataFrame:
    """Trusted rows -> one row per entity with one 32-bit average per indicator.

    Validation, averaging, filling and narrowing happen in one aggregation
    grouped by entity. Per indicator it keeps the smallest and largest whole
    row of the pair: they are equal exactly when every row of the pair is
    identical (repeats count once). A pair with different rows is held back
    and its cell is null, as is an absent pair. A kept pair's cell is the
    fixed-divisor mean of the window without its last year (or of all years
    with ``include_last``), a missing year making it null and ``fill``
    turning that null into a value, then rounded once to float. Rows with a
    null entity are held back; an entity with no kept pair gets no row.
    """
    years = list(years)
    if not names:
        return trusted.where(F.lit(False)).select(col(key).alias(key_alias))
    trusted = trusted.where(col(key).isNotNull() & col(indicator).isin(list(names)))
    row = F.struct(*[col(y).cast("double").alias(y) for y in years])
    aggs = []
    for i, name in enumerate(names):
        picked = F.when(col(indicator) == F.lit(name), row)
        aggs += [F.min(picked).alias(f"__lo{i}"), F.max(picked).alias(f"__hi{i}")]
    grouped = trusted.groupBy(col(key)).agg(*aggs)

    window = mean_window(years, include_last)
    measures, kept = [], []
    for i, name in enumerate(names):
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        ok = lo.isNotNull() & lo.eqNullSafe(hi)
        mean = strict_mean([lo.getField(y) for y in window])
        if fill is not None:
            mean = F.coalesce(mean, F.lit(float(fill)))
        measures.append(F.when(ok, mean.cast("float")).alias(prefix + name))
        kept.append(ok)
    any_kept = F.lit(False)
    for ok in kept:
        any_kept = any_kept | ok
    return grouped.where(any_kept).select(col(key).alias(key_alias), *measures)
