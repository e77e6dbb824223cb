"""Series and metadata operators on a few rows whose results are worked out by hand."""

from __future__ import annotations

import pytest

from panelforge.operators import series

KEYS = "country_name string, country_code string, indicator_name string, indicator_code string"


@pytest.fixture(scope="module")
def clean(spark):
    rows = [
        ("Alpha", "ALP", "Births", "B.1", "10", "20", "..", "40"),
        ("Beta", "BET", "Births", "B.1", None, "5", "0", "4"),
        ("Gamma", "GAM", "Deaths", "D.1", "x", None, "", ".."),
        ("Delta", "DEL", "Deaths", "D.1", "1", "2", "3", "600"),
    ]
    return spark.createDataFrame(rows, KEYS + ", `2019` string, `2020` string, `2021` string, `2022` string")


def rows_of(df, *names):
    return sorted(tuple(r) for r in df.select(*names).collect())


def test_latest_value(clean):
    got = rows_of(series.latest_value(clean), "country_name", "latest_year", "value", "first_year", "years_reported")
    assert got == [("Alpha", 2022, 40.0, 2019, 3), ("Beta", 2022, 4.0, 2020, 3), ("Delta", 2022, 600.0, 2019, 4)]


def test_year_over_year(clean):
    got = {tuple(r) for r in series.year_over_year(clean.where("indicator_name = 'Births'")).drop("indicator_name").collect()}
    assert got == {("Alpha", 2020, 10.0, 100.0), ("Beta", 2021, -5.0, -100.0), ("Beta", 2022, 4.0, None)}


def test_rolling_mean_needs_all_three_years(clean):
    got = rows_of(series.rolling_mean(clean), "country_name", "year", "mean3")
    assert got == [("Beta", 2022, 3.0), ("Delta", 2021, 2.0), ("Delta", 2022, pytest.approx(605 / 3))]


def test_trend_over_uneven_years(clean):
    alpha = series.trend_slope(clean.where("country_name = 'Alpha'"), 2019, 2022).first()
    # Years 0, 1, 3 against 10, 20, 40: a straight line of slope 10.
    assert (alpha["n_years"], alpha["slope"], alpha["level_2019"]) == (3, pytest.approx(10), pytest.approx(10))


def test_growth_rate_over_three_years(spark):
    rows = [("Alpha", "100", "800"), ("Beta", "0", "5"), ("Gamma", "7", "..")]
    df = spark.createDataFrame(rows, "country_name string, `2019` string, `2022` string")
    got = series.growth_rate(df, 2019, 2022).collect()
    assert [(r["country_name"], r["annual_growth"]) for r in got] == [("Alpha", pytest.approx(1.0))]


def test_gap_is_filled_between_reported_years_only(clean):
    got = rows_of(series.interpolate_gaps(clean.where("indicator_name = 'Births'")), "country_name", "year", "value", "imputed")
    assert got == [
        ("Alpha", 2019, 10.0, False), ("Alpha", 2020, 20.0, False), ("Alpha", 2021, 30.0, True), ("Alpha", 2022, 40.0, False),
        ("Beta", 2020, 5.0, False), ("Beta", 2021, 0.0, False), ("Beta", 2022, 4.0, False),
    ]


def test_unit_slip_against_the_median(clean):
    got = series.unit_slips(clean).collect()
    assert [(r["country_name"], r["year"], r["row_median"], r["ratio"]) for r in got] == [("Delta", 2022, 2.5, 240.0)]


def test_coverage_counts_numbers_only(clean):
    got = rows_of(series.year_coverage(clean.where("indicator_name = 'Deaths'")), "year", "rows", "reported", "share")
    assert got == [(2019, 2, 1, 0.5), (2020, 2, 1, 0.5), (2021, 2, 1, 0.5), (2022, 2, 1, 0.5)]
