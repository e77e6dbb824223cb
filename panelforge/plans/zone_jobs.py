"""Jobs over the raw panel, the trusted rows and the refined table.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame. Jobs that must write (zones, quarantine, JSON records)
write under the session's shared workspace (see
:mod:`panelforge.plans.workspace`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from panelforge.functions.names import col, quote
from panelforge.operators import filters, means, ordering, pairs
from panelforge.operators import profile as prof
from panelforge.plans import sqlparts, zones
from panelforge.plans.presets import (
    DEFAULT_SPEC,
    ENTITY,
    INDICATOR,
    LIFE_EXPECTANCY_TOTAL,
    REFINED_KEY,
    STUDY_INDICATORS,
    measure_name,
)
from panelforge.plans.workspace import Workspace
from panelforge.sources.records import to_json_records, write_json_lines
from panelforge.sources.tables import TableSet
from panelforge.sources.zones import register_table, write_zone

# The threshold of the historical life-expectancy query, in years.
LIFE_EXPECTANCY_LIMIT = 70.0


def trusted_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows computed from the raw panel (not written)."""
    return zones.trusted_rows(TableSet(spark, tables_dir).panel(), DEFAULT_SPEC)


def refined_frame(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """The refined table computed from the raw panel (not written); ``names`` limits it to some indicators."""
    trusted = trusted_frame(spark, tables_dir)
    if names is not None:
        trusted = filters.filter_indicators(trusted, INDICATOR, names)
    return zones.refine(trusted, DEFAULT_SPEC, names)


def built_zones(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Build the trusted and refined zones from the raw panel; return what was stored."""
    ws = Workspace.for_tables(spark, tables_dir)
    return zones.build_zones(spark, TableSet(spark, tables_dir).panel(), ws.trusted, ws.refined)


# --- raw panel -------------------------------------------------------------


def select_study_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and the eleven years before the last column, parsed, for every panel row."""
    from panelforge.operators.window import select_periods

    return select_periods(TableSet(spark, tables_dir).panel(), (0, 2), 11, 1)


def filter_study_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows of the six study indicators, matched exactly, all columns unchanged."""
    return filters.filter_indicators(TableSet(spark, tables_dir).panel(), INDICATOR, STUDY_INDICATORS)


def clean_panel_to_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trusted zone (keys, study window, study indicators) and return it."""
    ws = Workspace.for_tables(spark, tables_dir)
    return zones.clean_to_trusted(spark, TableSet(spark, tables_dir).panel(), ws.trusted, DEFAULT_SPEC)


def distinct_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct indicator names of the panel with their ascending binary rank."""
    return ordering.ranked_distinct(TableSet(spark, tables_dir).panel(), INDICATOR, "position")


def distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null entity names among the trusted rows."""
    t = trusted_frame(spark, tables_dir)
    return t.select(ENTITY).where(col(ENTITY).isNotNull()).distinct()


# Entity shown by the drill-down when none is named.
DEFAULT_ENTITY = "World"


def entity_slice(spark: SparkSession, tables_dir: str, value: str | None = DEFAULT_ENTITY) -> DataFrame:
    """All trusted rows of one entity (default ``World``), repeats included."""
    return filters.entity_slice(trusted_frame(spark, tables_dir), ENTITY, value)


def sort_panel_by_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows by indicator, then entity (nulls first), in binary order."""
    return filters.sort_panel(trusted_frame(spark, tables_dir), INDICATOR, ENTITY)


# --- per-row means -----------------------------------------------------------


def _years(t: DataFrame) -> list[str]:
    return zones.trusted_years(t)


def period_mean_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trusted row: fixed-divisor mean of the window without its last year; null on a gap."""
    t = trusted_frame(spark, tables_dir)
    return means.period_mean(t, _years(t)).select(ENTITY, INDICATOR, "avg")


def period_mean_skip_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trusted row: mean of the years present (window without its last year) and their count."""
    t = trusted_frame(spark, tables_dir)
    out = means.period_mean(t, _years(t), nulls="skip", count_out="n_years")
    return out.select(ENTITY, INDICATOR, "n_years", "avg")


def period_mean_include_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trusted row: fixed-divisor mean over all kept years; null on a gap."""
    t = trusted_frame(spark, tables_dir)
    return means.period_mean(t, _years(t), include_last=True).select(ENTITY, INDICATOR, "avg")


def fill_missing_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict means with null replaced by 0 (NaN untouched)."""
    return means.fill_missing(period_mean_strict(spark, tables_dir), ["avg"], 0.0)


def narrow_to_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled means rounded once to 32-bit floats."""
    return means.narrow_measures(fill_missing_averages(spark, tables_dir), ["avg"])


# --- validation and audits ---------------------------------------------------


def panel_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows held back by the refine step, in a zone of their own."""
    return write_zone(zones.quarantine(trusted_frame(spark, tables_dir)), Workspace.for_tables(spark, tables_dir).quarantine)


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.unique_rows_per_pair(trusted_frame(spark, tables_dir), (ENTITY, INDICATOR))


def zeroed_averages_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated pairs whose strict mean is null, i.e. refined cells set to 0 by a gap."""
    v = _validated(spark, tables_dir)
    window = means.mean_window(_years(v))
    cols = [col(y) for y in window]
    missing = F.lit(len(cols)) - means.present_count(cols)
    return v.select(
        ENTITY,
        INDICATOR,
        missing.cast("int").alias("missing_years"),
        means.present_mean(cols).alias("present_mean"),
    ).where(F.col("missing_years") > 0)


def entity_window_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: study indicators with a complete, partial, empty or absent window."""
    v = _validated(spark, tables_dir)
    window = means.mean_window(_years(v))
    n = means.present_count([col(y) for y in window])
    per_entity = v.groupBy(ENTITY).agg(
        F.count_if(n == len(window)).alias("complete"),
        F.count_if((n > 0) & (n < len(window))).alias("partial"),
        F.count_if(n == 0).alias("empty"),
        F.count(F.lit(1)).alias("__present"),
    )
    return per_entity.select(
        ENTITY,
        F.col("complete").cast("int"),
        F.col("partial").cast("int"),
        F.col("empty").cast("int"),
        (F.lit(len(STUDY_INDICATORS)) - F.col("__present")).cast("int").alias("absent"),
    )


# --- refined table -------------------------------------------------------------


def build_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the trusted and refined zones and the quarantine; report the rows and columns of each."""
    return zones.zone_sizes(built_zones(spark, tables_dir))


def refine_country_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trusted and refined zones; return the refined table."""
    return built_zones(spark, tables_dir)["refined"]


def life_expectancy_below_70(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities whose refined total life expectancy is below 70 years."""
    return filters.below_threshold(
        refined_frame(spark, tables_dir, [LIFE_EXPECTANCY_TOTAL]), REFINED_KEY, measure_name(LIFE_EXPECTANCY_TOTAL), LIFE_EXPECTANCY_LIMIT
    )


# Catalog names under which the refined zone is exposed to SQL.
CATALOG_DATABASE = "indicators"
CATALOG_TABLE = "refined_averages"


def catalog_life_expectancy_below_70(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The below-70 query as SQL over a catalog table defined on the refined zone.

    The zone is built, exposed as an external Parquet table (no copy) and
    queried with a lower-case, backticked column name, as an analyst would
    in a SQL console; Catalyst pushes the comparison into the Parquet scan.
    """
    built_zones(spark, tables_dir)
    measures = [StructField(measure_name(i).lower(), FloatType()) for i in STUDY_INDICATORS]
    schema = StructType([StructField(REFINED_KEY.lower(), StringType()), *measures])
    table = register_table(spark, CATALOG_TABLE, Workspace.for_tables(spark, tables_dir).refined, schema, database=CATALOG_DATABASE)
    measure = quote(measure_name(LIFE_EXPECTANCY_TOTAL).lower())
    return spark.sql(f"SELECT country AS Country, {measure} FROM {table} WHERE {measure} < {LIFE_EXPECTANCY_LIMIT}")


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the refined table."""
    return prof.table_shape(refined_frame(spark, tables_dir))


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every refined column."""
    return prof.column_info(refined_frame(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every numeric refined column."""
    return prof.describe_numeric(ordering.pin(refined_frame(spark, tables_dir))).orderBy("position").drop("position")


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct count, top value and its frequency of every text refined column."""
    return prof.describe_categorical(refined_frame(spark, tables_dir)).drop("position")


def distinct_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-missing values per refined column and the line-chart guard."""
    return prof.distinct_counts(refined_frame(spark, tables_dir)).drop("position")


def refined_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's whole profile of the refined table, one row per column."""
    return prof.profile(ordering.pin(refined_frame(spark, tables_dir)))


def select_categorical_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text columns of the refined table, in schema order."""
    return prof.select_by_type(refined_frame(spark, tables_dir), "categorical")


def approx_refined_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of every refined average."""
    return prof.approx_quartiles(refined_frame(spark, tables_dir))


def refined_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five refined rows in Country order, as the dashboard previews them."""
    return filters.preview(refined_frame(spark, tables_dir), 5, by=[REFINED_KEY])


def life_expectancy_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar-chart series of the first refined measure, ordered by Country."""
    return prof.chart_series(refined_frame(spark, tables_dir), REFINED_KEY, None, "bar")


def measure_line_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line-chart series of every refined measure that has more than one distinct value."""
    return prof.line_series(ordering.pin(refined_frame(spark, tables_dir)), REFINED_KEY)


def measure_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refined row as a JSON object; also written as JSON lines beside the refined zone."""
    refined = built_zones(spark, tables_dir)["refined"]
    records = to_json_records(refined, key=REFINED_KEY)
    write_json_lines(records.select("record"), Workspace.for_build(spark, tables_dir).path("refined_json"))
    return records


# --- reference SQL (DuckDB, over views named after the input tables) ------------

_T = sqlparts.with_ctes(sqlparts.TRUSTED_CTE)
_V = sqlparts.with_ctes(sqlparts.TRUSTED_CTE, sqlparts.VALIDATED_CTE)
_R = sqlparts.with_ctes(sqlparts.TRUSTED_CTE, sqlparts.VALIDATED_CTE, sqlparts.REFINED_CTE)
_LE_TOTAL = sqlparts.ident(measure_name(LIFE_EXPECTANCY_TOTAL))
_MEAN_COLS = [sqlparts.ident(str(y)) for y in sqlparts.MEAN_YEARS]
_PRESENT_N = "(" + " + ".join(f"(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END)" for c in _MEAN_COLS) + ")"
_PRESENT_SUM = "(" + " + ".join(f"coalesce({c}, 0.0)" for c in _MEAN_COLS) + ")"
_STRICT = sqlparts.strict_mean(sqlparts.MEAN_YEARS)
_REFINED_MEASURES = [measure_name(n) for n in sorted(STUDY_INDICATORS)]
_REFINED_COLUMNS = [(0, REFINED_KEY, "string")] + [(i + 1, m, "float") for i, m in enumerate(_REFINED_MEASURES)]

LIFE_EXPECTANCY_BELOW_70_SQL = _R + f'SELECT "Country", {_LE_TOTAL} FROM refined WHERE {_LE_TOTAL} < 70'

CATALOG_LIFE_EXPECTANCY_BELOW_70_SQL = _R + (
    f'SELECT "Country", {_LE_TOTAL} AS {sqlparts.ident(measure_name(LIFE_EXPECTANCY_TOTAL).lower())} '
    f"FROM refined WHERE {_LE_TOTAL} < 70"
)

REFINE_COUNTRY_AVERAGES_SQL = _R + "SELECT * FROM refined"

SELECT_STUDY_WINDOW_SQL = (
    "SELECT country_name, indicator_name, "
    + ", ".join(f"{sqlparts.num(f'y{y}')} AS {sqlparts.ident(str(y))}" for y in sqlparts.TRUSTED_YEARS)
    + " FROM panel"
)

FILTER_STUDY_INDICATORS_SQL = (
    "SELECT country_name, country_code, indicator_name, indicator_code, "
    + ", ".join(f"y{y} AS {sqlparts.ident(str(y))}" for y in sqlparts.YEARS)
    + f" FROM panel WHERE indicator_name IN ({sqlparts.STUDY_LIST})"
)

CLEAN_PANEL_TO_TRUSTED_SQL = _T + "SELECT * FROM trusted"

DISTINCT_INDICATORS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY indicator_name) - 1 AS INTEGER) AS position, indicator_name "
    "FROM (SELECT DISTINCT indicator_name FROM panel WHERE indicator_name IS NOT NULL)"
)

DISTINCT_ENTITIES_SQL = _T + "SELECT DISTINCT country_name FROM trusted WHERE country_name IS NOT NULL"

ENTITY_SLICE_SQL = _T + f"SELECT * FROM trusted WHERE country_name = {sqlparts.lit(DEFAULT_ENTITY)}"

SORT_PANEL_BY_INDICATOR_SQL = _T + "SELECT * FROM trusted ORDER BY indicator_name ASC, country_name ASC NULLS FIRST"

PERIOD_MEAN_STRICT_SQL = _T + f"SELECT country_name, indicator_name, {_STRICT} AS avg FROM trusted"

PERIOD_MEAN_SKIP_MISSING_SQL = _T + (
    f"SELECT country_name, indicator_name, CAST({_PRESENT_N} AS INTEGER) AS n_years, "
    f"CASE WHEN {_PRESENT_N} > 0 THEN {_PRESENT_SUM} / {_PRESENT_N} END AS avg FROM trusted"
)

PERIOD_MEAN_INCLUDE_LAST_SQL = _T + (
    f"SELECT country_name, indicator_name, {sqlparts.strict_mean(sqlparts.TRUSTED_YEARS)} AS avg FROM trusted"
)

FILL_MISSING_AVERAGES_SQL = _T + f"SELECT country_name, indicator_name, coalesce({_STRICT}, 0.0) AS avg FROM trusted"

NARROW_TO_FLOAT_SQL = _T + (
    f"SELECT country_name, indicator_name, CAST(coalesce({_STRICT}, 0.0) AS FLOAT) AS avg FROM trusted"
)

PANEL_QUARANTINE_SQL = _T + (
    ", conflicts AS (SELECT country_name, indicator_name FROM (SELECT DISTINCT * FROM trusted WHERE country_name IS NOT NULL) "
    "GROUP BY country_name, indicator_name HAVING count(*) > 1), "
    "flagged AS (SELECT t.*, CASE WHEN t.country_name IS NULL THEN 'null_country' "
    "WHEN c.country_name IS NOT NULL THEN 'conflicting_pair' END AS reason FROM trusted t LEFT JOIN conflicts c "
    "ON t.country_name = c.country_name AND t.indicator_name = c.indicator_name) "
    "SELECT *, count(*) AS copies FROM flagged WHERE reason IS NOT NULL GROUP BY ALL"
)

ZEROED_AVERAGES_AUDIT_SQL = _V + (
    f"SELECT country_name, indicator_name, CAST({len(_MEAN_COLS)} - {_PRESENT_N} AS INTEGER) AS missing_years, "
    f"CASE WHEN {_PRESENT_N} > 0 THEN {_PRESENT_SUM} / {_PRESENT_N} END AS present_mean "
    f"FROM validated WHERE {_PRESENT_N} < {len(_MEAN_COLS)}"
)

ENTITY_WINDOW_COVERAGE_SQL = _V + (
    f"SELECT country_name, CAST(count_if({_PRESENT_N} = {len(_MEAN_COLS)}) AS INTEGER) AS complete, "
    f"CAST(count_if({_PRESENT_N} > 0 AND {_PRESENT_N} < {len(_MEAN_COLS)}) AS INTEGER) AS partial, "
    f"CAST(count_if({_PRESENT_N} = 0) AS INTEGER) AS empty, "
    f"CAST({len(STUDY_INDICATORS)} - count(*) AS INTEGER) AS absent FROM validated GROUP BY country_name"
)

TABLE_SHAPE_SQL = _R + (
    "SELECT count(*) AS row_count, CAST(1 + (SELECT count(DISTINCT indicator_name) FROM trusted) AS INTEGER) AS column_count "
    "FROM refined"
)

COLUMN_INFO_SQL = _R + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, {sqlparts.lit(n)} AS column_name, {sqlparts.lit(t)} AS data_type, "
    f"count({sqlparts.ident(n)}) AS non_null FROM refined"
    for i, n, t in _REFINED_COLUMNS
)


def _numeric_stats(name: str) -> str:
    x = f"CAST({sqlparts.ident(name)} AS DOUBLE)"
    return (
        f"count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, "
        f"quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, "
        f"max({x}) AS max"
    )


DESCRIBE_NUMERIC_SQL = _R + " UNION ALL ".join(
    f"SELECT {sqlparts.lit(m)} AS column_name, {_numeric_stats(m)} FROM refined" for m in _REFINED_MEASURES
)

_TOP_COUNTRY = '(SELECT "Country" FROM refined WHERE "Country" IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1)'
_TOP_FREQ = '(SELECT count(*) FROM refined WHERE "Country" IS NOT NULL GROUP BY "Country" ORDER BY count(*) DESC, "Country" ASC LIMIT 1)'

DESCRIBE_CATEGORICAL_SQL = _R + (
    f"""SELECT 'Country' AS column_name, count("Country") AS count, count(DISTINCT "Country") AS "unique", """
    f"{_TOP_COUNTRY} AS top, {_TOP_FREQ} AS freq FROM refined"
)

DISTINCT_VALUE_COUNTS_SQL = _R + " UNION ALL ".join(
    f"SELECT {sqlparts.lit(n)} AS column_name, count(DISTINCT {sqlparts.ident(n)}) AS distinct_values, "
    f"count(DISTINCT {sqlparts.ident(n)}) > 1 AS more_than_one FROM refined"
    for _, n, _ in _REFINED_COLUMNS
)

REFINED_PROFILE_SQL = _R + " UNION ALL ".join(
    [
        f"SELECT CAST(0 AS INTEGER) AS position, 'Country' AS column_name, 'string' AS data_type, count(*) AS table_rows, "
        f'count("Country") AS non_null, count(DISTINCT "Country") AS distinct_values, '
        "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25, "
        "CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max, "
        f"{_TOP_COUNTRY} AS top, {_TOP_FREQ} AS top_freq FROM refined"
    ]
    + [
        f"SELECT CAST({i} AS INTEGER), {sqlparts.lit(m)}, 'float', count(*), count({sqlparts.ident(m)}), "
        f"count(DISTINCT {sqlparts.ident(m)}), "
        + ", ".join(
            f"{agg}(CAST({sqlparts.ident(m)} AS DOUBLE){extra})"
            for agg, extra in [
                ("avg", ""),
                ("stddev_samp", ""),
                ("min", ""),
                ("quantile_cont", ", 0.25"),
                ("quantile_cont", ", 0.5"),
                ("quantile_cont", ", 0.75"),
                ("max", ""),
            ]
        )
        + ", CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT) FROM refined"
        for i, _, m in [(i, None, m) for i, m, t in _REFINED_COLUMNS if t == "float"]
    ]
)

SELECT_CATEGORICAL_COLUMNS_SQL = _R + 'SELECT "Country" FROM refined'

REFINED_PREVIEW_SQL = _R + 'SELECT * FROM refined ORDER BY "Country" LIMIT 5'

LIFE_EXPECTANCY_CHART_SERIES_SQL = _R + f'SELECT "Country", {sqlparts.ident(_REFINED_MEASURES[0])} FROM refined ORDER BY "Country"'
