"""Jobs that put countries together: groups, inequality inside them, forecasts by level, peers, and the observation mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.names import col
from panelforge.operators import backtest, country_groups, mart, pairs, peers, regional, series
from panelforge.plans import sqlparts
from panelforge.plans.presets import ENTITY, INDICATOR, LIFE_EXPECTANCY_TOTAL, POPULATION, STUDY_INDICATORS
from panelforge.plans.series_jobs import clean_rows
from panelforge.plans.workspace import Workspace
from panelforge.sources.tables import TableSet
from panelforge.sources.zones import ROWS, write_tables

#: Measures whose level can be compared between areas of any size.
RATE_MEASURES = STUDY_INDICATORS[:5]
INEQUALITY_YEAR = 2022
#: Years from which past forecasts start, and years that they look ahead.
ORIGINS, HORIZONS = (2005, 2023), 5
#: Years over which countries are compared.
PEER_YEARS = (2013, 2022)


def aggregate_country_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indicator for the world, each region and each income group, beside the figure reported for the group."""
    tables = TableSet(spark, tables_dir)
    clean = pairs.unique_rows_per_pair(country_groups.rows_of_groups(tables.panel(), tables.economies()), (ENTITY, INDICATOR))
    return country_groups.aggregate_groups(clean, tables.economies(), tables.series(), POPULATION)


def health_inequality_within_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inequality of life expectancy and mortality among each country's districts, weighted by population."""
    clean = clean_rows(spark, tables_dir).where(col(INDICATOR).isin(*RATE_MEASURES, POPULATION))
    values = clean.select(ENTITY, INDICATOR, series.year_values(clean, INEQUALITY_YEAR, INEQUALITY_YEAR)[INEQUALITY_YEAR].alias("value"))
    weights = values.where((col(INDICATOR) == POPULATION) & (F.col("value") > 0)).select(ENTITY, F.col("value").alias("weight"))
    measured = values.where((col(INDICATOR) != POPULATION) & F.col("value").isNotNull()).withColumnRenamed(INDICATOR, "measure")
    return country_groups.district_inequality(measured.join(weights, ENTITY), TableSet(spark, tables_dir).economies())


def life_expectancy_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median errors of linear life expectancy forecasts on past years, per administrative level and horizon."""
    clean = clean_rows(spark, tables_dir).where(col(INDICATOR) == LIFE_EXPECTANCY_TOTAL)
    errors = backtest.forecast_errors(series.year_cells(clean, [ENTITY]), [ENTITY], ORIGINS, HORIZONS)
    levels = regional.uniquely_named(TableSet(spark, tables_dir).economies()).select(F.col("table_name").alias(ENTITY), "level")
    return backtest.median_errors(errors.join(levels, ENTITY), ["level", "horizon"])


def country_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five countries whose life expectancy and adult mortality developed most like each country's.

    Countries are compared by their positions in every year, which a cell that is a thousand times too large hardly moves.
    """
    clean = clean_rows(spark, tables_dir).where(col(INDICATOR).isin(*RATE_MEASURES))
    countries = regional.uniquely_named(TableSet(spark, tables_dir).economies().where("level = 'Country'"))
    first, last = PEER_YEARS
    years = last - first + 1
    measure = F.array_position(F.array(*map(F.lit, RATE_MEASURES)), col(INDICATOR)) - 1
    cells = (
        series.long_form(clean, [ENTITY, INDICATOR])
        .where(F.col("year").between(first, last))
        .join(countries.select(F.col("table_name").alias(ENTITY)), ENTITY)
        .select(F.col(ENTITY).alias("Country"), (measure * years + F.col("year") - first).cast("int").alias("cell"), "value")
    )
    places = peers.relative_positions(cells, "Country", "cell")
    return peers.nearest_peers(places, "Country", "cell", len(RATE_MEASURES) * years)


def publish_observation_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All observations with their country, topic, unit and number of notes; written with those held back."""
    tables = TableSet(spark, tables_dir)
    published, held = mart.observation_mart(clean_rows(spark, tables_dir), tables.economies(), tables.series(), tables.footnotes())
    return write_tables({ROWS: published, "quarantine": held}, Workspace.for_tables(spark, tables_dir).path("observations"))[ROWS]


# --- reference SQL (DuckDB, over views named after the input tables) ------------

_LONG = sqlparts.with_ctes(sqlparts.CLEAN_CTE, sqlparts.CLEAN_LONG_CTE)
_POPULATION = sqlparts.lit(POPULATION)
_NAMED = (
    "named AS (SELECT table_name, any_value(level) AS level, any_value(parent_code) AS parent_code FROM (SELECT DISTINCT * FROM economies) "
    "GROUP BY table_name HAVING count(*) = 1)"
)

AGGREGATE_COUNTRY_GROUPS_SQL = _LONG + (
    ", countries AS (SELECT table_name AS country_name, any_value(region) AS region, any_value(income_group) AS income_group "
    "FROM (SELECT DISTINCT * FROM economies WHERE level = 'Country') GROUP BY table_name HAVING count(*) = 1), "
    "groups AS (SELECT country_name, 'region' AS group_kind, region AS group_name FROM countries WHERE region IS NOT NULL "
    "UNION ALL SELECT country_name, 'income_group', income_group FROM countries WHERE income_group IS NOT NULL "
    "UNION ALL SELECT country_name, 'world', 'World' FROM countries), "
    "members AS (SELECT group_kind, group_name, count(*) AS members FROM groups GROUP BY ALL), "
    "methods AS (SELECT indicator_name, any_value(aggregation_method) AS method FROM series GROUP BY indicator_name HAVING count(*) = 1), "
    f"weights AS (SELECT country_name, year, value AS w FROM clean_long WHERE indicator_name = {_POPULATION} AND value > 0), "
    "found AS (SELECT group_kind, group_name, indicator_name, l.year, CASE method WHEN 'Sum' THEN sum(value) WHEN 'Median' THEN median(value) "
    "ELSE sum(w * value) / sum(w) END AS value, count(*) AS countries FROM clean_long l JOIN groups USING (country_name) "
    "JOIN methods USING (indicator_name) LEFT JOIN weights w ON w.country_name = l.country_name AND w.year = l.year "
    "WHERE method IN ('Sum', 'Median') OR (method = 'Weighted average' AND w IS NOT NULL) "
    "GROUP BY group_kind, group_name, indicator_name, l.year, method) "
    "SELECT f.*, m.members, r.value AS reported FROM found f JOIN members m USING (group_kind, group_name) "
    "LEFT JOIN clean_long r ON r.country_name = f.group_name AND r.indicator_name = f.indicator_name AND r.year = f.year"
)

HEALTH_INEQUALITY_WITHIN_COUNTRIES_SQL = _LONG + (
    f", {_NAMED}, cells AS (SELECT country_name, indicator_name, value FROM clean_long WHERE year = {INEQUALITY_YEAR}), "
    "areas AS (SELECT DISTINCT country_code, level, parent_code FROM economies), "
    "districts AS (SELECT c.country_code, p.country_code AS province, i.indicator_name AS measure, i.value AS x, w.value AS w "
    f"FROM cells i JOIN cells w ON w.country_name = i.country_name AND w.indicator_name = {_POPULATION} AND w.value > 0 "
    "JOIN named d ON d.table_name = i.country_name AND d.level = 'District' JOIN areas p ON p.country_code = d.parent_code AND p.level = 'Province' "
    "JOIN areas c ON c.country_code = p.parent_code AND c.level = 'Country' "
    f"WHERE i.indicator_name IN ({', '.join(map(sqlparts.lit, RATE_MEASURES))})), "
    "means AS (SELECT *, sum(w * x) OVER whole / sum(w) OVER whole AS m, sum(w * x) OVER part / sum(w) OVER part AS pm FROM districts "
    "WINDOW whole AS (PARTITION BY country_code, measure), part AS (PARTITION BY country_code, measure, province)), "
    "spread AS (SELECT country_code, measure, count(*) AS districts, any_value(m) AS mean, sum(w * (x - m) ** 2) / sum(w) AS v, "
    "sum(w * (pm - m) ** 2) / sum(w) AS b, min(x) < max(x) AS varied FROM means GROUP BY country_code, measure HAVING count(*) > 1) "
    "SELECT country_code, measure, districts, mean, round(v, 9) AS variance, round(b, 9) AS between_provinces, "
    "CASE WHEN varied THEN round(b / v, 9) END AS between_share FROM spread"
)

LIFE_EXPECTANCY_FORECAST_BACKTEST_SQL = _LONG + (
    f", {_NAMED}, life AS (SELECT n.level, country_name, year, value FROM clean_long JOIN named n ON n.table_name = country_name "
    f"WHERE indicator_name = {sqlparts.lit(LIFE_EXPECTANCY_TOTAL)}), "
    f"origins AS (SELECT range AS t FROM range({ORIGINS[0]}, {ORIGINS[1] + 1})), "
    "lines AS (SELECT level, country_name, t, regr_slope(value, year) AS slope, avg(value) AS y, avg(year) AS x, arg_max(value, year) AS latest "
    "FROM life JOIN origins ON year BETWEEN t - 10 AND t GROUP BY ALL HAVING count(*) >= 5) "
    "SELECT l.level, CAST(a.year - t AS INTEGER) AS horizon, count(*) AS forecasts, median(abs(y + slope * (a.year - x) - a.value)) AS trend_error, "
    "median(abs(latest - a.value)) AS naive_error FROM lines l JOIN life a ON a.country_name = l.country_name "
    f"AND a.year BETWEEN t + 1 AND t + {HORIZONS} GROUP BY l.level, a.year - t"
)

COUNTRY_PEERS_SQL = _LONG + (
    ", countries AS (SELECT table_name AS country_name FROM (SELECT DISTINCT * FROM economies WHERE level = 'Country') "
    "GROUP BY table_name HAVING count(*) = 1), "
    "cells AS (SELECT country_name, indicator_name, year, value FROM clean_long JOIN countries USING (country_name) "
    f"WHERE indicator_name IN ({', '.join(map(sqlparts.lit, RATE_MEASURES))}) AND year BETWEEN {PEER_YEARS[0]} AND {PEER_YEARS[1]}), "
    "places AS (SELECT *, (rank() OVER (PARTITION BY indicator_name, year ORDER BY value) - 1 "
    "+ (count(*) OVER (PARTITION BY indicator_name, year, value) - 1) / 2) / (count(*) OVER (PARTITION BY indicator_name, year) - 1) AS place FROM cells), "
    "compared AS (SELECT a.country_name AS Country, b.country_name AS peer, round(avg(abs(a.place - b.place)), 9) AS distance, count(*) AS shared_cells "
    "FROM places a JOIN places b USING (indicator_name, year) WHERE a.country_name <> b.country_name GROUP BY ALL HAVING count(*) >= 10) "
    "SELECT Country, CAST(row_number() OVER (PARTITION BY Country ORDER BY distance, peer) AS INTEGER) AS rank, peer, distance, shared_cells "
    "FROM compared QUALIFY rank <= 5"
)

PUBLISH_OBSERVATION_MART_SQL = _LONG.replace("WITH ", "WITH RECURSIVE ", 1) + (
    ", areas AS (SELECT DISTINCT country_code, table_name, level, region, income_group, parent_code FROM economies), "
    "up(country_code, area, depth) AS (SELECT country_code, country_code, 0 FROM areas UNION "
    "SELECT u.country_code, a.parent_code, u.depth + 1 FROM up u JOIN areas a ON a.country_code = u.area "
    "WHERE a.level <> 'Country' AND a.parent_code IS NOT NULL AND u.depth < 20), "
    "homes AS (SELECT u.country_code, arg_min(a, u.depth) AS home FROM up u JOIN areas a ON a.country_code = u.area AND a.level = 'Country' GROUP BY ALL), "
    "notes AS (SELECT upper(CountryCode) AS cc, SeriesCode AS sc, TRY_CAST(regexp_replace(Year, '^YR', '') AS INTEGER) AS year, "
    "count(DISTINCT DESCRIPTION) AS notes FROM footnotes WHERE regexp_full_match(Year, 'YR\\d+|\\d{4}') GROUP BY ALL) "
    "SELECT l.country_name, l.indicator_name, l.year, l.value, e.level, home.table_name AS country, home.region AS region, "
    "home.income_group AS income_group, s.topic, s.unit_of_measure, coalesce(n.notes, 0) AS notes "
    "FROM clean_long l JOIN (SELECT DISTINCT country_code, level FROM areas) e ON e.country_code = l.country_code "
    "JOIN (SELECT DISTINCT series_code, topic, unit_of_measure FROM series) s ON s.series_code = l.indicator_code "
    "LEFT JOIN homes h ON h.country_code = l.country_code "
    "LEFT JOIN notes n ON n.cc = l.country_code AND n.sc = l.indicator_code AND n.year = l.year"
)
