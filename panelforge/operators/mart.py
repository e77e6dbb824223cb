"""One table of all observations with what the metadata say about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.hierarchy import ancestors, unique_areas
from panelforge.operators.metadata import distinct_notes, note_year
from panelforge.operators.ordering import pin
from panelforge.operators.series import parse_years, rows_per_year


def area_countries(economies: DataFrame) -> DataFrame:
    """Every area's code and level, and the first country met from it upwards, with region and income group.

    The three are null for areas without one, such as aggregates or areas
    whose parents form a loop.
    """
    areas = unique_areas(economies)
    itself = areas.select("country_code", F.col("country_code").alias("ancestor_code"), F.lit(0).alias("depth"))
    country = F.struct(F.col("table_name").alias("country"), "region", "income_group").alias("found")
    countries = economies.where("level = 'Country'").select(F.col("country_code").alias("ancestor_code"), country).distinct()
    nearest = itself.unionByName(ancestors(areas)).join(countries, "ancestor_code").groupBy("country_code").agg(F.min_by("found", "depth").alias("found"))
    levels = areas.select("country_code", "level").distinct()
    return levels.join(nearest, "country_code", "left").select("country_code", "level", "found.*")


def notes_by_area(footnotes: DataFrame) -> DataFrame:
    """(country_code, noted): per area, a map from indicator code to a map from year to the number of distinct notes."""
    notes = distinct_notes(footnotes).select(
        F.upper("CountryCode").alias("country_code"), F.col("SeriesCode").alias("indicator_code"), note_year(F.col("Year")).alias("year"), "DESCRIPTION"
    )
    counts = notes.where("year is not null").groupBy("country_code", "indicator_code", "year").agg(F.count_distinct("DESCRIPTION").alias("n"))
    years = counts.groupBy("country_code", "indicator_code").agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("notes"))
    return years.groupBy("country_code").agg(F.map_from_entries(F.collect_list(F.struct("indicator_code", "notes"))).alias("noted"))


def observation_mart(clean: DataFrame, economies: DataFrame, series: DataFrame, footnotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Published observations and those held back, with the reason: ``unknown_area`` or ``unknown_series``.

    Metadata join the wide rows, one per area and indicator, before these
    are turned into one row per year. Notes come with their area, so that
    the wide rows are shuffled once for both; their cells are numbers by then.
    """
    ids = ["country_name", "country_code", "indicator_name", "indicator_code"]
    parsed, values = parse_years(clean, ids)
    areas = area_countries(economies).withColumn("known_area", F.lit(True)).join(notes_by_area(footnotes), "country_code", "left")
    topics = series.select(F.col("series_code").alias("indicator_code"), "topic", "unit_of_measure", F.lit(True).alias("known_series")).distinct()
    placed = parsed.join(areas, "country_code", "left").withColumn("notes", F.try_element_at("noted", F.col("indicator_code"))).drop("noted")
    reason = F.when(F.col("known_area").isNull(), "unknown_area").when(F.col("known_series").isNull(), "unknown_series")
    rows = pin(placed.join(topics, "indicator_code", "left").withColumn("reason", reason).drop("known_area", "known_series"))
    about = ["level", "country", "region", "income_group", "topic", "unit_of_measure"]
    published = rows_per_year(rows.where("reason is null"), ["country_name", "indicator_name", *about, "notes"], values, "value")
    held = rows_per_year(rows.where("reason is not null"), [*ids, "reason"], values, "value").where("value is not null")
    notes = F.coalesce(F.try_element_at("notes", F.col("year")), F.lit(0)).cast("long")
    return published.where("value is not null").select("country_name", "indicator_name", "year", "value", *about, notes.alias("notes")), held
