"""How far linear forecasts of past years missed what was reported later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.ordering import exact_quantiles, pin


def forecast_errors(cells: DataFrame, key: Sequence[str], origins: tuple[int, int], horizons: int, window: int = 11, at_least: int = 5) -> DataFrame:
    """Absolute errors of a trend and of the last value, per origin year and horizon.

    ``cells`` has the key, year and value, one row for every year of a
    series, values may be null. A forecast is made from the ``window`` years
    up to its origin if ``at_least`` of them have a value: ``trend_error`` is
    that of their least-squares line, ``naive_error`` that of the latest one.
    """
    known = F.when(F.col("value").isNotNull(), F.col("year") - origins[0])
    recent = Window.partitionBy(*key).orderBy("year").rangeBetween(1 - window, 0)
    ahead = Window.partitionBy(*key).orderBy("year")
    sums = {
        "n": F.count("value"), "x": F.sum(known), "y": F.sum("value"), "xy": F.sum(known * F.col("value")), "xx": F.sum(known * known),
        "latest": F.last("value", ignorenulls=True),
    }
    later = F.array(*(F.struct(F.lit(h).alias("horizon"), F.lead("value", h).over(ahead).alias("actual")) for h in range(1, horizons + 1)))
    forecasts = (
        cells.select(*key, "year", *(total.over(recent).alias(name) for name, total in sums.items()), later.alias("later"))
        .where(F.col("year").between(*origins) & (F.col("n") >= at_least))
        .select("*", F.inline("later"))
        .where("actual is not null")
    )
    slope = (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / (F.col("n") * F.col("xx") - F.col("x") * F.col("x"))
    at = F.col("year") - origins[0] + F.col("horizon")
    trend = F.col("y") / F.col("n") + slope * (at - F.col("x") / F.col("n"))
    return forecasts.select(
        *key, "year", "horizon", F.abs(trend - F.col("actual")).alias("trend_error"), F.abs(F.col("latest") - F.col("actual")).alias("naive_error")
    )


def median_errors(errors: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Number of forecasts and median errors per group."""
    errors = pin(errors)
    out = errors.groupBy(*groups).agg(F.count("*").alias("forecasts"))
    for error in ("trend_error", "naive_error"):
        out = out.join(exact_quantiles(errors, groups, error, (0.5,), (error,), F.xxhash64(*errors.columns)), list(groups))
    return out
