"""Small operators: generic pivot guards, unions, previews, chart series, type selection."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from panelforge.operators import filters, pivot, profile


def _long(spark, rows):
    return spark.createDataFrame(rows, "country string, ind string, v double")


def test_pivot_places_by_name(spark):
    df = _long(spark, [("A", "x", 1.0), ("A", "y", 2.0), ("B", "y", 3.0)])
    got = {r["Country"]: (r["Avg x"], r["Avg y"]) for r in pivot.pivot_indicators(df, "country", "ind", "v", ["x", "y"]).collect()}
    assert got == {"A": (1.0, 2.0), "B": (None, 3.0)}


@pytest.mark.parametrize(
    "rows", [[("A", "x", 1.0), ("A", "x", 2.0)], [(None, "x", 1.0)]], ids=["repeated pair", "null key"]
)
def test_pivot_fails_loudly(spark, rows):
    with pytest.raises((PySparkException, Py4JJavaError)):
        pivot.pivot_indicators(_long(spark, rows), "country", "ind", "v", ["x"]).collect()


def test_append_rows_keeps_duplicates(spark):
    a = _long(spark, [("A", "x", 1.0)])
    assert filters.append_rows(a, a, a).count() == 3
    with pytest.raises(ValueError):
        filters.append_rows()


def test_preview_is_a_top_k(spark):
    df = _long(spark, [(c, "x", float(i)) for i, c in enumerate("edcbafg")])
    assert [r["country"] for r in filters.preview(df, 3, by=["country"]).collect()] == ["a", "b", "c"]
    assert filters.preview(df, 2).count() == 2


def test_chart_series_guard(spark):
    flat = spark.createDataFrame([("A", 1.0), ("B", 1.0)], "Country string, `Avg z` float")
    assert profile.chart_series(flat, "Country", kind="line").count() == 0
    assert [r["Country"] for r in profile.chart_series(flat, "Country", kind="bar").collect()] == ["A", "B"]
    with pytest.raises(ValueError):
        profile.chart_series(flat.select("Country"), "Country")


def test_select_by_type(spark):
    df = spark.createDataFrame([("A", 1.0, 2)], "Country string, `Avg z` float, n int")
    assert profile.select_by_type(df, "categorical").columns == ["Country"]
    assert profile.select_by_type(df, "numeric").columns == ["Avg z", "n"]
    assert profile.select_by_type(df.select("Country"), "numeric").columns == []
