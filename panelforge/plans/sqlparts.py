"""Building blocks of the DuckDB reference SQL that tests compare the jobs with.

The reference SQL reads the input tables as DuckDB views named after them
(``panel``, ``economies``, ...), with the landed column names (``y2013``).
These helpers spell the shared steps once: parsing a cell, the trusted rows,
their validation, the refined table and the clean panel rows.
"""

from __future__ import annotations

from panelforge.plans.presets import STUDY_INDICATORS

FIRST_YEAR, LAST_YEAR = 1995, 2024
YEARS = list(range(FIRST_YEAR, LAST_YEAR + 1))
TRUSTED_YEARS = list(range(2013, 2024))
MEAN_YEARS = TRUSTED_YEARS[:-1]


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def ident(name: str) -> str:
    """A double-quoted SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


STUDY_LIST = ", ".join(lit(n) for n in STUDY_INDICATORS)


def num(expr: str) -> str:
    """A raw cell read as a double when it is a plain decimal number, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') THEN CAST(trim({expr}) AS DOUBLE) END)"


def year_list(years: list[int], prefix: str = "y") -> str:
    return ", ".join(f"{prefix}{y}" for y in years)


TRUSTED_CTE = (
    "trusted AS (SELECT country_name, indicator_name, "
    + ", ".join(f"{num(f'y{y}')} AS {ident(str(y))}" for y in TRUSTED_YEARS)
    + f" FROM panel WHERE indicator_name IN ({STUDY_LIST}))"
)

VALIDATED_CTE = (
    "validated AS (SELECT * FROM (SELECT DISTINCT * FROM trusted WHERE country_name IS NOT NULL) "
    "QUALIFY count(*) OVER (PARTITION BY country_name, indicator_name) = 1)"
)


def strict_mean(years: list[int]) -> str:
    return "(" + " + ".join(ident(str(y)) for y in years) + f") / {float(len(years))}"


REFINED_CTE = (
    'refined AS (SELECT country_name AS "Country", '
    + ", ".join(
        f"CAST(max(CASE WHEN indicator_name = {lit(n)} THEN coalesce({strict_mean(MEAN_YEARS)}, 0.0) END) AS FLOAT) "
        f"AS {ident('Avg ' + n)}"
        for n in sorted(STUDY_INDICATORS)
    )
    + " FROM validated GROUP BY country_name)"
)

CLEAN_CTE = (
    "clean AS (SELECT * FROM (SELECT DISTINCT * FROM panel WHERE country_name IS NOT NULL AND indicator_name IS NOT NULL) "
    "QUALIFY count(*) OVER (PARTITION BY country_name, indicator_name) = 1)"
)

CLEAN_LONG_CTE = (
    "clean_long AS (SELECT country_name, country_code, indicator_name, indicator_code, "
    "CAST(substr(yname, 2) AS INTEGER) AS year, " + num("txt") + " AS value "
    f"FROM (UNPIVOT clean ON {year_list(YEARS)} INTO NAME yname VALUE txt) WHERE {num('txt')} IS NOT NULL)"
)

# Clean long form including years without a value (value NULL), for gap logic.
CLEAN_CELLS_CTE = (
    "clean_cells AS (SELECT country_name, country_code, indicator_name, indicator_code, "
    "CAST(substr(yname, 2) AS INTEGER) AS year, " + num("txt") + " AS value "
    f"FROM clean UNPIVOT INCLUDE NULLS (txt FOR yname IN ({year_list(YEARS)})))"
)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
