"""Analytics over the year series of a wide panel.

Most of these run row by row: a clean panel row already holds its whole
series (one column per year), so changes, moving means, trends and outlier
tests are column expressions over that row, evaluated JVM-side with no
shuffle; rows per year come from ``unpivot``, which Spark plans as a
code-generated Expand.

Inputs are clean rows (see :func:`panelforge.operators.pairs.unique_rows_per_pair`)
whose year columns hold raw text; cells are parsed with
:func:`panelforge.functions.cells.parse_decimal`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.cells import to_number
from panelforge.functions.names import col
from panelforge.functions.years import year_columns

SERIES_KEY = ("country_name", "indicator_name")


def year_values(df: DataFrame, first: int | None = None, last: int | None = None) -> dict[int, Column]:
    """Parsed value column of every year column of ``df`` within [first, last]."""
    out = {}
    for name, y in year_columns(df.columns):
        if (first is None or y >= first) and (last is None or y <= last):
            out[y] = to_number(df, name)
    return out


def parse_years(
    df: DataFrame, keep: Sequence[str], first: int | None = None, last: int | None = None
) -> tuple[DataFrame, dict[int, Column]]:
    """Project ``keep`` plus one parsed double column per year; return it and the year columns.

    Parsing once into its own column means each cell's text is matched and
    cast once, however many expressions read the value afterwards (Spark
    does not inline a non-trivial expression that is read more than once).
    """
    values = year_values(df, first, last)
    parsed = df.select(*[col(k) for k in keep], *[v.alias(f"__v{y}") for y, v in values.items()])
    return parsed, {y: F.col(f"__v{y}") for y in values}


def rows_per_year(parsed: DataFrame, keep: Sequence[str], columns: dict[int, Column], name: str) -> DataFrame:
    """One row per kept row and year: ``keep``, year and the year's column as ``name``.

    ``columns`` maps each year to a column of ``parsed`` (all of one type).
    Spark plans this as an Expand, which stays inside whole-stage codegen.
    """
    staged = parsed.select(*[col(k) for k in keep], *[c.alias(f"__u{y}") for y, c in sorted(columns.items())])
    long = staged.unpivot([col(k) for k in keep], [F.col(f"__u{y}") for y in sorted(columns)], "__y", name)
    return long.select(*[col(k) for k in keep], F.substring("__y", 4, 4).cast("int").alias("year"), F.col(name))


def _cells(values: dict[int, Column]) -> Column:
    """Array of (year, value) structs in year order, missing values included."""
    return F.array(*[F.struct(F.lit(y).alias("year"), v.alias("value")) for y, v in sorted(values.items())])


def _present(values: dict[int, Column]) -> Column:
    return F.filter(_cells(values), lambda c: c["value"].isNotNull())


def year_cells(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """One row per input row and year, whether its cell is a number or not: ``ids``, year, value."""
    parsed, values = parse_years(df, ids)
    return rows_per_year(parsed, ids, values, "value")


def long_form(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """One row per input row and year whose cell is a number: ``ids``, year, value.

    Repeated input rows give repeated output rows; the row count equals
    the number of numeric cells.
    """
    parsed, values = parse_years(df, ids)
    return rows_per_year(parsed, ids, values, "value").where(F.col("value").isNotNull())


def latest_value(df: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per row with a value: latest_year, value, first_year and years_reported."""
    parsed, values = parse_years(df, key)
    newest_first = sorted(values, reverse=True)
    latest_year = F.coalesce(*[F.when(values[y].isNotNull(), F.lit(y)) for y in newest_first])
    latest = F.coalesce(*[values[y] for y in newest_first])
    first_year = F.coalesce(*[F.when(values[y].isNotNull(), F.lit(y)) for y in sorted(values)])
    reported = reduce(add, [F.when(v.isNotNull(), 1).otherwise(0) for v in values.values()])
    return parsed.select(
        *[col(k) for k in key],
        latest_year.cast("int").alias("latest_year"),
        latest.alias("value"),
        first_year.cast("int").alias("first_year"),
        reported.cast("int").alias("years_reported"),
    ).where(F.col("latest_year").isNotNull())


def year_over_year(df: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per row and year y with values in y and y-1: change and percent change.

    ``pct_change`` is null when the previous value is 0.
    """
    parsed, values = parse_years(df, key)
    steps = {}
    for y in sorted(values):
        if y - 1 not in values:
            continue
        cur, prev = values[y], values[y - 1]
        change = cur - prev
        steps[y] = F.when(
            cur.isNotNull() & prev.isNotNull(),
            F.struct(
                change.alias("change"),
                F.when(prev != 0, F.try_divide(F.lit(100.0) * change, prev)).alias("pct_change"),
            ),
        )
    long = rows_per_year(parsed, key, steps, "__s").where(F.col("__s").isNotNull())
    return long.select(*[col(k) for k in key], "year", "__s.change", "__s.pct_change")


def rolling_mean(df: DataFrame, span: int = 3, key: Sequence[str] = SERIES_KEY, out: str = "mean3") -> DataFrame:
    """Per row and year y whose ``span`` years ending at y all have values: their mean."""
    parsed, values = parse_years(df, key)
    means = {}
    for y in sorted(values):
        years = [y - k for k in range(span - 1, -1, -1)]
        if any(v not in values for v in years):
            continue
        cells = [values[v] for v in years]
        complete = reduce(lambda a, b: a & b, [c.isNotNull() for c in cells])
        means[y] = F.when(complete, reduce(add, cells) / F.lit(float(span)))
    return rows_per_year(parsed, key, means, out).where(F.col(out).isNotNull())


def linear_trend(df: DataFrame, keep: Sequence[str], first: int, last: int) -> DataFrame:
    """Least-squares line of value against year over the present values of each row.

    Returns ``keep`` plus n, slope, mean_year and mean_value (the line passes
    through the means). Computed in centred form for numerical stability,
    one projection per stage so no sub-expression is evaluated twice.
    """
    parsed, values = parse_years(df, keep, first, last)
    vcols = [v for _, v in sorted(values.items())]
    present = {y: v.isNotNull() for y, v in values.items()}
    n = reduce(add, [F.when(p, 1).otherwise(0) for p in present.values()])
    sum_x = reduce(add, [F.when(present[y], F.lit(float(y))).otherwise(0.0) for y in values])
    sum_y = reduce(add, [F.coalesce(v, F.lit(0.0)) for v in values.values()])
    sums = parsed.select(*[col(k) for k in keep], *vcols, n.alias("n"), sum_x.alias("__sx"), sum_y.alias("__sy"))
    centred = sums.select(
        *[col(k) for k in keep],
        *vcols,
        "n",
        F.try_divide(F.col("__sx"), F.col("n")).alias("mean_year"),
        F.try_divide(F.col("__sy"), F.col("n")).alias("mean_value"),
    )
    mx, my = F.col("mean_year"), F.col("mean_value")
    sxy = reduce(add, [F.when(present[y], (F.lit(float(y)) - mx) * (v - my)).otherwise(0.0) for y, v in values.items()])
    sxx = reduce(add, [F.when(present[y], (F.lit(float(y)) - mx) * (F.lit(float(y)) - mx)).otherwise(0.0) for y in values])
    return centred.select(*[col(k) for k in keep], "n", F.try_divide(sxy, sxx).alias("slope"), "mean_year", "mean_value")


def trend_slope(
    df: DataFrame, first: int = 2013, last: int = 2022, min_years: int = 2, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Per row with at least ``min_years`` values in [first, last]: n_years, slope, level at ``first``."""
    t = linear_trend(df, key, first, last)
    level = F.col("mean_value") + F.col("slope") * (F.lit(float(first)) - F.col("mean_year"))
    return t.where(F.col("n") >= min_years).select(
        *[col(k) for k in key], F.col("n").cast("int").alias("n_years"), "slope", level.alias(f"level_{first}")
    )


def trend_forecast(
    df: DataFrame,
    first: int = 2013,
    last: int = 2023,
    min_years: int = 5,
    horizons: Sequence[int] = (2025, 2030),
    key: Sequence[str] = ("country_name",),
) -> DataFrame:
    """Per row with at least ``min_years`` values in [first, last]: slope and the line at ``horizons``."""
    t = linear_trend(df, key, first, last)
    projections = [
        (F.col("mean_value") + F.col("slope") * (F.lit(float(h)) - F.col("mean_year"))).alias(f"forecast_{h}")
        for h in horizons
    ]
    return t.where(F.col("n") >= min_years).select(
        *[col(k) for k in key], F.col("n").cast("int").alias("n_years"), "slope", *projections
    )


def growth_rate(df: DataFrame, start: int = 2013, end: int = 2023, key: str = "country_name") -> DataFrame:
    """Average annual growth between two years, for rows positive in both."""
    values = year_values(df, start, end)
    ends = df.select(col(key), values[start].alias(f"pop_{start}"), values[end].alias(f"pop_{end}"))
    a, b = F.col(f"pop_{start}"), F.col(f"pop_{end}")
    return ends.where((a > 0) & (b > 0)).select(
        col(key), a, b, (F.pow(F.try_divide(b, a), F.lit(1.0 / (end - start))) - F.lit(1.0)).alias("annual_growth")
    )


def interpolate_gaps(df: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Fill gaps inside each series by linear interpolation; no extrapolation.

    One row per series and year from its first to its last reported year:
    year, value, imputed. A row holds its whole series, so its gaps are
    filled before it becomes one row per year, and nothing is sorted.
    """
    parsed, values = parse_years(df, key)
    reported = parsed.select(*[col(k) for k in key], _present(values).alias("__v"))

    def up_to_next(cell: Column, position: Column) -> Column:
        following = F.get("__v", position + 1)
        gap, years = following["value"] - cell["value"], (following["year"] - cell["year"]).cast("double")

        def filled(year: Column) -> Column:
            share = F.try_divide((year - cell["year"]).cast("double"), years)
            value = F.when(year == cell["year"], cell["value"]).otherwise(cell["value"] + gap * share)
            return F.struct(year.alias("year"), value.alias("value"), (year > cell["year"]).alias("imputed"))

        return F.transform(F.sequence(cell["year"], F.coalesce(following["year"] - 1, cell["year"])), filled)

    return reported.select(*[col(k) for k in key], F.inline(F.flatten(F.transform("__v", up_to_next))))


def unit_slips(df: DataFrame, factor: float = 100.0, min_values: int = 3, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Cells above ``factor`` times their row's median (rows with ``min_values`` values, median > 0)."""
    parsed, values = parse_years(df, key)
    present = _present(values)
    arrays = parsed.select(*[col(k) for k in key], present.alias("__v"))
    sorted_values = F.array_sort(F.transform("__v", lambda c: c["value"]))
    n = F.size(sorted_values)
    mid = F.element_at(sorted_values, (F.floor(n / 2) + 1).cast("int"))
    low_mid = F.element_at(sorted_values, F.floor(n / 2).cast("int"))
    median = F.when(n % 2 == 1, mid).otherwise((low_mid + mid) / 2.0)
    rows = arrays.select(*[col(k) for k in key], "__v", F.size("__v").alias("__n"), median.alias("row_median"))
    rows = rows.where((F.col("__n") >= min_values) & (F.col("row_median") > 0))
    slips = F.filter("__v", lambda c: c["value"] > F.lit(factor) * F.col("row_median"))
    return rows.select(*[col(k) for k in key], "row_median", F.inline(slips)).select(
        *[col(k) for k in key],
        F.col("year").cast("int").alias("year"),
        "value",
        "row_median",
        F.try_divide(F.col("value"), F.col("row_median")).alias("ratio"),
    )


def year_coverage(df: DataFrame, indicator: str = "indicator_name") -> DataFrame:
    """Per indicator and year column: rows, rows reporting a number, and the share.

    One aggregation grouped by indicator with one counter per year; partial
    aggregation keeps a very common indicator cheap.
    """
    parsed, values = parse_years(df, [indicator])
    years = sorted(values)
    agg = parsed.groupBy(col(indicator)).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(values[y]).alias(f"__r{y}") for y in years]
    )
    cells = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"__r{y}").alias("reported")) for y in years])
    return agg.select(col(indicator), "rows", F.inline(cells)).select(
        col(indicator),
        F.col("year").cast("int").alias("year"),
        "rows",
        F.col("reported").cast("bigint").alias("reported"),
        (F.col("reported") / F.col("rows")).cast("double").alias("share"),
    )
