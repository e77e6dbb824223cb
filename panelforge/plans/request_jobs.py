"""Jobs over the lookup service: available measures and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators import lookup, requests
from panelforge.operators.lookup import GREETING_ROUTE, LISTING_ROUTE, MEASURE_ROUTE
from panelforge.plans import sqlparts
from panelforge.plans.presets import REFINED_KEY, STUDY_INDICATORS, measure_name
from panelforge.plans.zone_jobs import refined_frame
from panelforge.sources.tables import TableSet


def available_data_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures a caller can request: every refined column but the key, in schema order.

    Reads the refined zone as the service does and fails when it cannot be
    read or lacks the key column.
    """
    return lookup.available_measures(refined_frame(spark, tables_dir), REFINED_KEY)


# The measure most often asked for, spelled as callers usually send it.
DEFAULT_MEASURE_REQUEST = "  avg life expectancy at birth, total (years) "


def measure_for_all_countries(spark: SparkSession, tables_dir: str, name: str = DEFAULT_MEASURE_REQUEST) -> DataFrame:
    """The lookup service's main answer: Country and one loosely named measure for every refined row.

    The name is stripped and lower-cased against the stored names; the
    result carries the stored spelling. A missing name or the key column
    raise ValueError, an unknown name KeyError listing the measures.
    """
    return lookup.lookup_measure(refined_frame(spark, tables_dir), name, REFINED_KEY)


def resolve_measure_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request resolved against the refined measures, as the service answers it."""
    refined = refined_frame(spark, tables_dir)
    reqs = requests.unique_requests(TableSet(spark, tables_dir).api_requests())
    return lookup.resolve_requests(reqs, refined.columns, REFINED_KEY)


def top_requested_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three measures most often requested successfully (ties share a rank)."""
    return requests.top_measures(resolve_measure_requests(spark, tables_dir), 3)


def unresolved_requests_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of requests the service could not answer, by kind of failure."""
    return requests.unresolved_by_day(resolve_measure_requests(spark, tables_dir))


def approx_request_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup parameters (stripped, lower-cased) with at least 5% of the requests."""
    return requests.heavy_hitters(TableSet(spark, tables_dir).api_requests(), 0.05)


# --- reference SQL (DuckDB, over views named after the input tables) ------------

# Unicode white space, as the lookup strips it from both sides of a name.
_SPACE = "[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_NORM = f"lower(regexp_replace(column_param, '^{_SPACE}+|{_SPACE}+$', '', 'g'))"
_COLUMNS = [REFINED_KEY] + [measure_name(n) for n in sorted(STUDY_INDICATORS)]

RESOLVE_MEASURE_REQUESTS_SQL = (
    "WITH cols(pos, norm, stored) AS (VALUES "
    + ", ".join(f"({i}, {sqlparts.lit(c.strip().lower())}, {sqlparts.lit(c)})" for i, c in enumerate(_COLUMNS))
    + "), reqs AS (SELECT DISTINCT * FROM api_requests), "
    f"matched AS (SELECT r.*, (SELECT stored FROM cols WHERE cols.norm = {_NORM} ORDER BY pos LIMIT 1) AS m FROM reqs r), "
    "outcomes AS (SELECT request_id, timezone('UTC', received_at) AS received_at, route, CASE "
    f"WHEN route = {sqlparts.lit(GREETING_ROUTE)} THEN 'greeting' WHEN route = {sqlparts.lit(LISTING_ROUTE)} THEN 'listing' "
    f"WHEN route <> {sqlparts.lit(MEASURE_ROUTE)} THEN 'unknown_route' "
    "WHEN column_param IS NULL OR column_param = '' THEN 'missing' WHEN m IS NULL THEN 'not_found' "
    f"WHEN m = {sqlparts.lit(REFINED_KEY)} THEN 'key_column' ELSE 'ok' END AS outcome, m FROM matched) "
    "SELECT request_id, received_at, route, outcome, CASE WHEN outcome = 'ok' THEN m END AS measure FROM outcomes"
)

_RESOLVED = RESOLVE_MEASURE_REQUESTS_SQL.replace(
    "SELECT request_id, received_at, route, outcome, CASE WHEN outcome = 'ok' THEN m END AS measure FROM outcomes",
    ", resolved AS (SELECT request_id, received_at, route, outcome, CASE WHEN outcome = 'ok' THEN m END AS measure "
    "FROM outcomes) ",
)

TOP_REQUESTED_MEASURES_SQL = _RESOLVED + (
    "SELECT measure, requests, rnk AS rank FROM (SELECT measure, count(*) AS requests, "
    "CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rnk FROM resolved WHERE outcome = 'ok' GROUP BY measure) "
    "WHERE rnk <= 3"
)

UNRESOLVED_REQUESTS_BY_DAY_SQL = _RESOLVED + (
    "SELECT CAST(received_at AS DATE) AS day, outcome, count(*) AS requests FROM resolved "
    "WHERE outcome IN ('missing', 'key_column', 'not_found') GROUP BY 1, 2"
)

APPROX_REQUEST_HEAVY_HITTERS_SQL = (
    f"WITH p AS (SELECT {_NORM} AS param FROM (SELECT DISTINCT * FROM api_requests) "
    f"WHERE route = {sqlparts.lit(MEASURE_ROUTE)} AND column_param IS NOT NULL) "
    "SELECT param, count(*) / (SELECT count(*) FROM p) AS estimated_share FROM p GROUP BY param "
    "HAVING count(*) / (SELECT count(*) FROM p) >= 0.05"
)

MEASURE_FOR_ALL_COUNTRIES_SQL = sqlparts.with_ctes(
    sqlparts.TRUSTED_CTE, sqlparts.VALIDATED_CTE, sqlparts.REFINED_CTE
) + f'SELECT "Country", {sqlparts.ident(measure_name(STUDY_INDICATORS[2]))} FROM refined'

AVAILABLE_DATA_COLUMNS_SQL = (
    sqlparts.with_ctes(sqlparts.TRUSTED_CTE)
    + "SELECT CAST(row_number() OVER (ORDER BY indicator_name) - 1 AS INTEGER) AS position, 'Avg ' || indicator_name "
    "AS column_name FROM (SELECT DISTINCT indicator_name FROM trusted)"
)
