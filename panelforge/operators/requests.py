"""Reports over the lookup service's request log.

The log holds retries as exact copies of a request; :func:`unique_requests`
keeps one of each with a plain DISTINCT, which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.names import strip_lower
from panelforge.operators.lookup import MEASURE_ROUTE

FAILURES = ("missing", "key_column", "not_found")


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request: retries are identical rows and collapse."""
    return requests.distinct()


def utc_day(ts_col: str) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def top_measures(resolved: DataFrame, k: int = 3) -> DataFrame:
    """Measures most often requested successfully: measure, requests, rank (ties share a rank).

    Ranking runs over one row per measure, a set bounded by the refined
    table's columns, after a partially aggregated count.
    """
    counts = resolved.where(F.col("outcome") == "ok").groupBy("measure").agg(F.count(F.lit(1)).alias("requests"))
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.col("requests").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k)


def unresolved_by_day(resolved: DataFrame) -> DataFrame:
    """Per UTC day and failure kind: requests the service could not answer."""
    return (
        resolved.where(F.col("outcome").isin(list(FAILURES)))
        .groupBy(utc_day("received_at").alias("day"), "outcome")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def heavy_hitters(requests: DataFrame, min_share: float = 0.05, route: str = MEASURE_ROUTE) -> DataFrame:
    """Normalized lookup parameters with at least ``min_share`` of the requests, with their share.

    Counts are exact: Spark combines them per parameter on the map side, so
    the shuffle carries one row per distinct parameter and task. The total
    is a single number computed from those counts; only it reaches the
    driver.
    """
    params = (
        unique_requests(requests.where(F.col("route") == route))
        .where(F.col("column_param").isNotNull())
        .select(strip_lower(F.col("column_param")).alias("param"))
    )
    counts = params.groupBy("param").agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).first()[0] or 0
    if total == 0:
        return counts.select("param", F.lit(None).cast("double").alias("estimated_share")).where(F.lit(False))
    share = F.col("__n") / F.lit(float(total))
    return counts.select("param", share.alias("estimated_share")).where(F.col("estimated_share") >= min_share)
