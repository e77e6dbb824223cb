"""The zone build on a hand-made panel: window, null rule, float rounding, pivot, profile."""

from __future__ import annotations

import math

import golden
import pytest
from pyspark.sql import functions as F

from panelforge.operators import filters, means, pairs, profile
from panelforge.plans import zones
from panelforge.plans.presets import LIFE_EXPECTANCY_TOTAL, STUDY_INDICATORS, measure_name
from panelforge.sources.panel import read_panel_csv


@pytest.fixture(scope="module")
def refined(spark):
    return zones.refine(zones.trusted_rows(golden.panel(spark)))


def test_trusted_shape(spark):
    t = zones.trusted_rows(golden.panel(spark))
    assert t.columns == ["country_name", "indicator_name"] + [str(y) for y in range(2013, 2024)]
    assert t.count() == 24


def test_refined_values(refined):
    assert refined.columns == ["Country"] + [measure_name(n) for n in sorted(STUDY_INDICATORS)]
    got = {r["Country"]: [r[measure_name(n)] for n in STUDY_INDICATORS] for r in refined.collect()}
    assert got == golden.EXPECTED
    assert dict(refined.dtypes)[measure_name(STUDY_INDICATORS[0])] == "float"


def test_below_seventy(refined):
    out = filters.below_threshold(refined, "Country", measure_name(LIFE_EXPECTANCY_TOTAL), 70)
    assert sorted(tuple(r) for r in out.collect()) == [("Alpha", 69.5), ("Beta, Rep.", 0.0), ("Gamma", 0.0)]


def test_skip_missing_mean(spark):
    t = zones.trusted_rows(golden.panel(spark))
    out = means.period_mean(t, zones.trusted_years(t), nulls="skip", count_out="n").where(
        F.col("indicator_name") == LIFE_EXPECTANCY_TOTAL
    )
    got = {r["country_name"]: (r["avg"], r["n"]) for r in out.collect()}
    assert got["Beta, Rep."] == (pytest.approx(718 / 9), 9)
    assert got["Gamma"] == (None, 0)


def test_profile_numbers(refined):
    shape = profile.table_shape(refined).first()
    assert (shape["row_count"], shape["column_count"]) == (4, 7)
    info = profile.column_info(refined).collect()
    assert all(r["non_null"] == 4 for r in info)
    total = measure_name(LIFE_EXPECTANCY_TOTAL)
    num = {r["column_name"]: r for r in profile.describe_numeric(refined).collect()}[total]
    assert num["count"] == 4 and num["mean"] == pytest.approx(34.875)
    assert num["std"] == pytest.approx(40.270699, rel=1e-6)
    assert (num["min"], num["p25"], num["p50"], num["p75"], num["max"]) == (0.0, 0.0, 34.75, 69.625, 70.0)
    cat = profile.describe_categorical(refined).first()
    assert (cat["count"], cat["unique"], cat["top"], cat["freq"]) == (4, 4, "Alpha", 1)
    distinct = {r["column_name"]: r["distinct_values"] for r in profile.distinct_counts(refined).collect()}
    assert distinct[total] == 3


def test_csv_round_trip(spark, tmp_path):
    path = tmp_path / "IndicatorsData.csv"
    path.write_text(golden.csv_text())
    panel = read_panel_csv(spark, str(path))
    assert panel.columns[:4] == ["country_name", "country_code", "indicator_name", "indicator_code"]
    got = {r["Country"]: [r[measure_name(n)] for n in STUDY_INDICATORS] for r in zones.refine(zones.trusted_rows(panel)).collect()}
    assert got == golden.EXPECTED


def test_trailing_comma_shifts_window(spark, tmp_path):
    path = tmp_path / "IndicatorsData.csv"
    path.write_text(golden.csv_text(trailing_comma=True))
    t = zones.trusted_rows(read_panel_csv(spark, str(path)))
    assert zones.trusted_years(t) == [str(y) for y in range(2014, 2025)]


def test_profile_matches_pandas(refined):
    pdf = refined.toPandas()
    total = measure_name(LIFE_EXPECTANCY_TOTAL)
    d = pdf[total].astype("float64").describe()
    num = {r["column_name"]: r for r in profile.describe_numeric(refined).collect()}[total]
    for ours, theirs in [("mean", "mean"), ("std", "std"), ("p25", "25%"), ("p50", "50%"), ("p75", "75%")]:
        assert math.isclose(num[ours], d[theirs], rel_tol=1e-9, abs_tol=1e-12)


def test_refined_rows_do_not_depend_on_partitioning(spark):
    base = golden.panel(spark)
    a = sorted(tuple(r) for r in zones.refine(zones.trusted_rows(base)).collect())
    b = sorted(tuple(r) for r in zones.refine(zones.trusted_rows(base.repartition(7).orderBy(F.rand(3)))).collect())
    assert a == b


def test_validation_dedups_identical_rows(spark):
    t = zones.trusted_rows(golden.panel(spark))
    assert pairs.unique_rows_per_pair(t.unionByName(t)).count() == t.count()
