"""Jobs over the clean series of the raw panel.

Clean rows: rows with both keys, identical rows once, and pairs that carry
two different rows dropped (:func:`panelforge.operators.pairs.unique_rows_per_pair`).
Every job here starts from them, so one aggregation shuffle is the only
exchange most of them need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.names import col
from panelforge.operators import pairs, series
from panelforge.plans import sqlparts
from panelforge.operators.comparisons import rank_correlations
from panelforge.operators.metadata import name_variants
from panelforge.operators.ordering import pin
from panelforge.operators.robust import trimmed_means
from panelforge.plans.presets import ENTITY, INDICATOR, LIFE_EXPECTANCY_TOTAL, POPULATION, STUDY_INDICATORS
from panelforge.sources.tables import TableSet

PANEL_IDS = ("country_name", "country_code", "indicator_name", "indicator_code")


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of the raw panel, year cells still raw text."""
    return pairs.unique_rows_per_pair(TableSet(spark, tables_dir).panel(), (ENTITY, INDICATOR))


def panel_long_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric cell of the raw panel as one row (repeats and all)."""
    return series.long_form(TableSet(spark, tables_dir).panel(), PANEL_IDS).select(
        *PANEL_IDS, F.col("year").cast("int").alias("year"), "value"
    )


def latest_available_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent value per clean series, with its year, first year and year count."""
    return series.latest_value(clean_rows(spark, tables_dir))


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute and percent change between consecutive reported years of every clean series."""
    out = series.year_over_year(clean_rows(spark, tables_dir))
    return out.select(ENTITY, INDICATOR, F.col("year").cast("int").alias("year"), "change", "pct_change")


def rolling_three_year_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-year moving average where all three years are reported."""
    out = series.rolling_mean(clean_rows(spark, tables_dir), 3)
    return out.select(ENTITY, INDICATOR, F.col("year").cast("int").alias("year"), "mean3")


def indicator_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of every clean series over 2013-2022 (two or more values)."""
    return series.trend_slope(clean_rows(spark, tables_dir), 2013, 2022, 2)


def life_expectancy_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total life expectancy trend over 2013-2023 per area, projected to 2025 and 2030."""
    clean = clean_rows(spark, tables_dir).where(col(INDICATOR) == F.lit(LIFE_EXPECTANCY_TOTAL))
    return series.trend_forecast(clean, 2013, 2023, 5, (2025, 2030), (ENTITY,))


def population_growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average annual population growth 2013-2023 of every area positive in both years."""
    clean = clean_rows(spark, tables_dir).where(col(INDICATOR) == F.lit(POPULATION))
    return series.growth_rate(clean, 2013, 2023, ENTITY)


def impute_missing_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps inside each clean series filled by linear interpolation, flagged as imputed."""
    return series.interpolate_gaps(clean_rows(spark, tables_dir))


def unit_slip_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells above 100 times their series median, as a unit slip would make them."""
    return series.unit_slips(clean_rows(spark, tables_dir), 100.0, 3)


def trimmed_indicator_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-sigma trimmed 2022 cross-area mean per indicator."""
    clean = clean_rows(spark, tables_dir)
    values = clean.select(col(INDICATOR), series.year_values(clean, 2022, 2022)[2022].alias("value"))
    return trimmed_means(values, INDICATOR, "value", 3.0, 3)


def life_expectancy_correlates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of every indicator with total life expectancy across areas, by their 2022 values.

    Ranks keep a cell that is a thousand times too large from deciding the result.
    """
    clean = clean_rows(spark, tables_dir)
    values = pin(clean.select(ENTITY, INDICATOR, series.year_values(clean, 2022, 2022)[2022].alias("value")).where("value is not null"))
    total = col(INDICATOR) == F.lit(LIFE_EXPECTANCY_TOTAL)
    both = values.where(~total).join(values.where(total).select(ENTITY, F.col("value").alias("life_expectancy")), ENTITY)
    found = rank_correlations(both, INDICATOR, "value", "life_expectancy", 3)
    return found.select(INDICATOR, F.col("pairs").alias("areas"), F.round("correlation", 9).alias("correlation"))


def indicator_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per indicator and year: clean rows, rows reporting a number, and the share."""
    return series.year_coverage(clean_rows(spark, tables_dir), INDICATOR)


def duplicate_panel_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(entity, indicator) pairs with more than one raw row, and whether the copies differ."""
    return pairs.duplicate_keys(TableSet(spark, tables_dir).panel(), [ENTITY, INDICATOR])


def indicator_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator names that miss a study indicator only by case or white space."""
    return name_variants(TableSet(spark, tables_dir).panel(), STUDY_INDICATORS, INDICATOR)


def approx_distinct_areas_per_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct area codes per indicator (1% relative deviation)."""
    panel = TableSet(spark, tables_dir).panel()
    return (
        panel.where(col(INDICATOR).isNotNull())
        .groupBy(INDICATOR)
        .agg(F.approx_count_distinct("country_code", rsd=0.01).cast("bigint").alias("areas_estimate"))
    )


# --- reference SQL (DuckDB, over views named after the input tables) ------------

_C = sqlparts.with_ctes(sqlparts.CLEAN_CTE, sqlparts.CLEAN_LONG_CTE)
_CELLS = sqlparts.with_ctes(sqlparts.CLEAN_CTE, sqlparts.CLEAN_CELLS_CTE)

PANEL_LONG_FORM_SQL = (
    "SELECT country_name, country_code, indicator_name, indicator_code, CAST(substr(yname, 2) AS INTEGER) AS year, "
    f"{sqlparts.num('txt')} AS value FROM (UNPIVOT panel ON {sqlparts.year_list(sqlparts.YEARS)} INTO NAME yname VALUE txt) "
    f"WHERE {sqlparts.num('txt')} IS NOT NULL"
)

LATEST_AVAILABLE_VALUE_SQL = _C + (
    "SELECT country_name, indicator_name, CAST(max(year) AS INTEGER) AS latest_year, arg_max(value, year) AS value, "
    "CAST(min(year) AS INTEGER) AS first_year, CAST(count(*) AS INTEGER) AS years_reported "
    "FROM clean_long GROUP BY country_name, indicator_name"
)

YEAR_OVER_YEAR_CHANGE_SQL = _C + (
    "SELECT a.country_name, a.indicator_name, a.year, a.value - b.value AS change, "
    "CASE WHEN b.value <> 0 THEN 100.0 * (a.value - b.value) / b.value END AS pct_change "
    "FROM clean_long a JOIN clean_long b ON a.country_name = b.country_name AND a.indicator_name = b.indicator_name "
    "AND b.year = a.year - 1"
)

ROLLING_THREE_YEAR_MEAN_SQL = _C + (
    "SELECT c.country_name, c.indicator_name, c.year, (a.value + b.value + c.value) / 3.0 AS mean3 "
    "FROM clean_long c JOIN clean_long b ON b.country_name = c.country_name AND b.indicator_name = c.indicator_name "
    "AND b.year = c.year - 1 JOIN clean_long a ON a.country_name = c.country_name AND a.indicator_name = c.indicator_name "
    "AND a.year = c.year - 2"
)

INDICATOR_TREND_SLOPE_SQL = _C + (
    "SELECT country_name, indicator_name, CAST(count(*) AS INTEGER) AS n_years, regr_slope(value, year) AS slope, "
    "avg(value) - regr_slope(value, year) * (avg(year) - 2013) AS level_2013 "
    "FROM clean_long WHERE year BETWEEN 2013 AND 2022 GROUP BY country_name, indicator_name HAVING count(*) >= 2"
)

LIFE_EXPECTANCY_TREND_FORECAST_SQL = _C + (
    "SELECT country_name, CAST(count(*) AS INTEGER) AS n_years, regr_slope(value, year) AS slope, "
    "avg(value) + regr_slope(value, year) * (2025 - avg(year)) AS forecast_2025, "
    "avg(value) + regr_slope(value, year) * (2030 - avg(year)) AS forecast_2030 "
    f"FROM clean_long WHERE year BETWEEN 2013 AND 2023 AND indicator_name = {sqlparts.lit(LIFE_EXPECTANCY_TOTAL)} "
    "GROUP BY country_name HAVING count(*) >= 5"
)

POPULATION_GROWTH_RATE_SQL = sqlparts.with_ctes(sqlparts.CLEAN_CTE) + (
    f"SELECT country_name, p13 AS pop_2013, p23 AS pop_2023, pow(p23 / p13, 0.1) - 1 AS annual_growth FROM "
    f"(SELECT country_name, {sqlparts.num('y2013')} AS p13, {sqlparts.num('y2023')} AS p23 FROM clean "
    f"WHERE indicator_name = {sqlparts.lit(POPULATION)}) WHERE p13 > 0 AND p23 > 0"
)

IMPUTE_MISSING_YEARS_SQL = _CELLS + (
    "SELECT country_name, indicator_name, year, coalesce(value, pv + (nv - pv) * ((year - py) / (ny - py))) AS value, "
    "value IS NULL AS imputed FROM (SELECT *, "
    "last_value(value IGNORE NULLS) OVER (PARTITION BY country_name, indicator_name ORDER BY year "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv, "
    "last_value(CASE WHEN value IS NOT NULL THEN year END IGNORE NULLS) OVER (PARTITION BY country_name, indicator_name "
    "ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS py, "
    "first_value(value IGNORE NULLS) OVER (PARTITION BY country_name, indicator_name ORDER BY year "
    "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv, "
    "first_value(CASE WHEN value IS NOT NULL THEN year END IGNORE NULLS) OVER (PARTITION BY country_name, indicator_name "
    "ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ny FROM clean_cells) "
    "WHERE py IS NOT NULL AND ny IS NOT NULL"
)

UNIT_SLIP_OUTLIERS_SQL = _C + (
    ", medians AS (SELECT country_name, indicator_name, median(value) AS m FROM clean_long "
    "GROUP BY country_name, indicator_name HAVING count(*) >= 3) "
    "SELECT l.country_name, l.indicator_name, l.year, l.value, m.m AS row_median, l.value / m.m AS ratio "
    "FROM clean_long l JOIN medians m ON l.country_name = m.country_name AND l.indicator_name = m.indicator_name "
    "WHERE m.m > 0 AND l.value > 100 * m.m"
)

LIFE_EXPECTANCY_CORRELATES_SQL = _C + (
    ", cells AS (SELECT country_name, indicator_name, value FROM clean_long WHERE year = 2022), "
    "pairs AS (SELECT i.indicator_name, i.value AS x, l.value AS y FROM cells i JOIN cells l USING (country_name) "
    f"WHERE l.indicator_name = {sqlparts.lit(LIFE_EXPECTANCY_TOTAL)} AND i.indicator_name <> l.indicator_name), "
    "ranks AS (SELECT indicator_name, "
    + ", ".join(
        f"rank() OVER (PARTITION BY indicator_name ORDER BY {s}) "
        f"+ (count(*) OVER (PARTITION BY indicator_name, {s}) - 1) / 2 AS r{s}"
        for s in "xy"
    )
    + " FROM pairs) SELECT indicator_name, count(*) AS areas, CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) "
    "THEN round(corr(rx, ry), 9) END AS correlation FROM ranks GROUP BY indicator_name HAVING count(*) >= 3"
)

INDICATOR_YEAR_COVERAGE_SQL = _CELLS + (
    "SELECT indicator_name, year, count(*) AS rows, count(value) AS reported, count(value) / count(*) AS share "
    "FROM clean_cells GROUP BY indicator_name, year"
)

DUPLICATE_PANEL_KEYS_SQL = (
    "SELECT country_name, indicator_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, "
    "count(*) > 1 AS conflicting FROM (SELECT *, count(*) AS n FROM panel "
    "WHERE country_name IS NOT NULL AND indicator_name IS NOT NULL GROUP BY ALL) "
    "GROUP BY country_name, indicator_name HAVING sum(n) > 1"
)

_NORMALIZE = "regexp_replace(regexp_replace(lower({x}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"

INDICATOR_NAME_VARIANTS_SQL = (
    "WITH study(name) AS (VALUES " + ", ".join(f"({sqlparts.lit(n)})" for n in STUDY_INDICATORS) + "), "
    "names AS (SELECT indicator_name AS variant, count(*) AS rows FROM panel WHERE indicator_name IS NOT NULL GROUP BY 1) "
    f"SELECT variant, s.name AS study_indicator, rows FROM names JOIN study s ON {_NORMALIZE.format(x='variant')} = "
    f"{_NORMALIZE.format(x='s.name')} WHERE variant NOT IN (SELECT name FROM study)"
)
