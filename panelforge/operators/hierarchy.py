"""Area hierarchy: districts inside provinces inside countries.

The hierarchy follows ``parent_code`` to any depth. Ancestors are found by
iterated joins, one level per round, with the frontier checkpointed each
round; each round's work is proportional to the areas still climbing, and
the result has one row per (area, ancestor) pair, which is the area count
times the depth, never all pairs of areas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.ordering import pin
from panelforge.operators.series import year_values


def area_values(clean: DataFrame, indicator: str, year: int, code: str = "country_code") -> DataFrame:
    """(code, value): the ``year`` value of each clean ``indicator`` row, keyed by area code.

    Should several clean rows carry one code, the value of the smallest
    entity name is used, so each code has one value.
    """
    values = year_values(clean, year, year)
    rows = clean.where(F.col("indicator_name") == F.lit(indicator)).select(
        F.col(code), F.col("country_name"), values[year].alias("value")
    )
    rows = rows.where(F.col(code).isNotNull() & F.col("value").isNotNull())
    return rows.groupBy(code).agg(F.min_by("value", "country_name").alias("value"))


def unique_areas(economies: DataFrame) -> DataFrame:
    """Area metadata with identical rows once (rows that share a code are copies)."""
    return economies.select("country_code", "level", "parent_code").distinct()


def ancestors(areas: DataFrame) -> DataFrame:
    """(country_code, ancestor_code, depth) for every area and every area above it.

    Stops when no area finds a new one above it, so cycles in
    ``parent_code``, and areas below one, end too. Each pair has its smallest depth.
    """
    edges = areas.select(F.col("country_code").alias("child"), F.col("parent_code").alias("parent")).where(
        F.col("parent").isNotNull()
    ).distinct()
    frontier = pin(
        edges.select(F.col("child").alias("country_code"), F.col("parent").alias("ancestor_code"), F.lit(1).alias("depth"))
    )
    levels = [frontier]
    while frontier.limit(1).count() > 0:
        step = (
            frontier.join(edges, frontier["ancestor_code"] == edges["child"])
            .select("country_code", F.col("parent").alias("ancestor_code"), (F.col("depth") + 1).alias("depth"))
            .where(F.col("ancestor_code") != F.col("country_code"))
            .distinct()
        )
        for level in levels:
            step = step.join(level.select("country_code", "ancestor_code"), ["country_code", "ancestor_code"], "left_anti")
        frontier = pin(step)
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels)


def district_rollup(economies: DataFrame, populations: DataFrame, year_label: str = "district_total") -> DataFrame:
    """Per Country or Province with districts below it: districts, reported, and their population sum."""
    areas = unique_areas(economies)
    districts = areas.where(F.col("level") == "District").select("country_code")
    links = ancestors(areas).join(districts, "country_code", "left_semi")
    pops = populations.select(F.col("country_code"), F.col("value").alias("__pop"))
    with_pop = links.join(pops, "country_code", "left")
    upper = areas.where(F.col("level").isin("Country", "Province")).select(
        F.col("country_code").alias("ancestor_code"), "level"
    ).distinct()
    per_ancestor = with_pop.groupBy("ancestor_code").agg(
        F.count_distinct("country_code").alias("districts"),
        F.count_distinct(F.when(F.col("__pop").isNotNull(), F.col("country_code"))).alias("reported"),
        F.sum("__pop").alias(year_label),
    )
    return per_ancestor.join(upper, "ancestor_code").select(
        F.col("ancestor_code").alias("country_code"),
        "level",
        "districts",
        "reported",
        F.when(F.col("reported") > 0, F.col(year_label)).alias(year_label),
    )


def province_consistency(economies: DataFrame, populations: DataFrame) -> DataFrame:
    """Per Province with its own population and a child District with one: reported, districts_sum, ratio."""
    areas = unique_areas(economies)
    pops = populations.select("country_code", F.col("value").alias("__pop"))
    provinces = areas.where(F.col("level") == "Province").select("country_code").distinct().join(pops, "country_code")
    children = (
        areas.where((F.col("level") == "District") & F.col("parent_code").isNotNull())
        .select("country_code", "parent_code")
        .distinct()
        .join(pops, "country_code")
        .groupBy(F.col("parent_code").alias("country_code"))
        .agg(F.sum("__pop").alias("districts_sum"))
    )
    return provinces.join(children, "country_code").select(
        "country_code",
        F.col("__pop").alias("reported"),
        "districts_sum",
        F.try_divide(F.col("districts_sum"), F.col("__pop")).alias("ratio"),
    )
