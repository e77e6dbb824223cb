"""Comparisons of refined averages across entities and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.names import col, col_or_null


def gender_gap(refined: DataFrame, female: str, male: str, key: str = "Country") -> DataFrame:
    """Female minus male average, for rows where both are present and above 0.

    A refined 0 stands for a missing year, so it is skipped rather than
    read as a value. The gap is computed on the stored floats widened to double.
    """
    f, m = col_or_null(refined, female), col_or_null(refined, male)
    return refined.where(f.isNotNull() & m.isNotNull() & (f > 0) & (m > 0)).select(
        col(key),
        f.alias("female"),
        m.alias("male"),
        (f.cast("double") - m.cast("double")).alias("gap"),
    )


def country_regions(economies: DataFrame) -> DataFrame:
    """(table_name, region) of country-level areas with a region; identical rows once."""
    return (
        economies.where((F.col("level") == "Country") & F.col("region").isNotNull())
        .select("table_name", "region")
        .distinct()
    )


def uniquely_named(areas: DataFrame) -> DataFrame:
    """The rows of ``areas`` whose table_name no other row has; identical rows count once."""
    rest = [c for c in areas.columns if c != "table_name"]
    alone = areas.distinct().groupBy("table_name").agg(F.count("*").alias("__n"), *(F.first(col(c)).alias(c) for c in rest))
    return alone.where("__n = 1").select(*(col(c) for c in areas.columns))


def countries_of(economies: DataFrame) -> DataFrame:
    """Country-level areas that their name identifies."""
    return uniquely_named(economies.where(F.col("level") == "Country"))


def regional_means(refined: DataFrame, economies: DataFrame, measure: str, key: str = "Country") -> DataFrame:
    """Per region: countries with the measure above 0, their mean, min and max."""
    m = col_or_null(refined, measure)
    values = refined.where(m > 0).select(col(key).alias("__k"), m.cast("double").alias("__v"))
    regions = country_regions(economies)
    joined = values.join(regions, values["__k"] == regions["table_name"])
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("countries"),
        F.avg("__v").alias("mean_le"),
        F.min("__v").alias("min_le"),
        F.max("__v").alias("max_le"),
    )


def weighted_regional_means(
    refined: DataFrame, economies: DataFrame, weights: DataFrame, measure: str, key: str = "Country"
) -> DataFrame:
    """Per region: countries, total weight and the weight-averaged measure.

    ``weights`` holds (country_name, weight) with one row per name; rows
    without a positive weight are left out.
    """
    m = col_or_null(refined, measure)
    values = refined.where(m > 0).select(col(key).alias("__k"), m.cast("double").alias("__v"))
    regions = country_regions(economies)
    w = weights.where(F.col("weight") > 0).select(F.col("country_name").alias("__k"), "weight")
    joined = values.join(regions, values["__k"] == regions["table_name"]).join(w, "__k")
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("weight").alias("population"),
        (F.sum(F.col("weight") * F.col("__v")) / F.sum("weight")).alias("weighted_le"),
    )
