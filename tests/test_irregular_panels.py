"""Irregular raw panels: missing, repeated and conflicting pairs, odd names, bad windows."""

from __future__ import annotations

import golden
import pytest
from pyspark.sql import functions as F

from panelforge.operators.window import select_periods
from panelforge.plans import zones
from panelforge.plans.presets import STUDY_INDICATORS, StudySpec, measure_name

I1, I2, I6 = STUDY_INDICATORS[0], STUDY_INDICATORS[1], STUDY_INDICATORS[5]


def _refined(df, spec=StudySpec()):
    return {r["Country"]: r.asDict() for r in zones.refine(zones.trusted_rows(df, spec), spec).collect()}


def test_missing_pair_is_null(spark):
    df = golden.panel(spark).where(~((F.col("country_name") == "Alpha") & (F.col("indicator_name") == I2)))
    got = _refined(df)
    assert got["Alpha"][measure_name(I2)] is None
    assert got["Alpha"][measure_name(I1)] == 74.5


def test_repeated_identical_row_counts_once(spark):
    extra = [r for r in golden.rows() if r[0] == "Alpha" and r[2] == I1]
    assert _refined(golden.panel(spark, extra))["Alpha"][measure_name(I1)] == 74.5


def test_conflicting_pair_is_held_back(spark):
    row = list(next(r for r in golden.rows() if r[0] == "Alpha" and r[2] == I1))
    row[4 + 5] = "123"  # a different 2016 value
    df = golden.panel(spark, [tuple(row)])
    got = _refined(df)
    assert got["Alpha"][measure_name(I1)] is None
    held = zones.quarantine(zones.trusted_rows(df)).collect()
    assert {r["reason"] for r in held} == {"conflicting_pair"} and len(held) == 2


def test_null_entity_is_held_back(spark):
    row = list(golden.rows()[0])
    row[0] = None
    df = golden.panel(spark, [tuple(row)])
    assert set(_refined(df)) == set(golden.AREAS)
    held = zones.quarantine(zones.trusted_rows(df)).collect()
    assert [r["reason"] for r in held] == ["null_country"]


def test_absent_indicator_drops_column_unless_pinned(spark):
    df = golden.panel(spark).where(F.col("indicator_name") != I6)
    assert len(next(iter(_refined(df).values()))) == 6
    pinned = StudySpec(names=tuple(sorted(STUDY_INDICATORS)))
    assert len(next(iter(_refined(df, pinned).values()))) == 7


def test_only_distractor_gives_empty_table(spark):
    df = golden.panel(spark).where(F.col("indicator_name") == golden.DISTRACTOR)
    out = zones.refine(zones.trusted_rows(df))
    assert out.columns == ["Country"] and out.count() == 0


def test_variant_names_are_filtered(spark):
    row = list(golden.rows()[0])
    row[2] = I1.lower()
    assert zones.trusted_rows(golden.panel(spark, [tuple(row)])).count() == 24


def test_junk_and_empty_columns_zero_the_average(spark):
    df = golden.panel(spark).withColumn("2016", F.lit(None).cast("string"))
    assert all(v == 0.0 for r in _refined(df).values() for k, v in r.items() if k != "Country")
    row = list(next(r for r in golden.rows() if r[0] == "Alpha" and r[2] == I1))
    df2 = golden.panel(spark).where(~((F.col("country_name") == "Alpha") & (F.col("indicator_name") == I1)))
    row[4 + 7] = ".."
    assert _refined(df2.unionByName(spark.createDataFrame([tuple(row)], golden.schema())))["Alpha"][measure_name(I1)] == 0.0


def test_non_consecutive_window_fails(spark):
    df = golden.panel(spark).drop("2018")
    with pytest.raises(ValueError):
        select_periods(df)


def test_names_with_quotes_commas_dots_survive(spark):
    odd = 'Rate, "adjusted" (per 1.000)'  # made up for the test
    rows = [(a, c, odd, code, *cells) for a, c, _, code, *cells in golden.rows() if _ == I1]
    spec = StudySpec(indicators=(odd,))
    got = _refined(golden.panel(spark, rows), spec)
    assert got["Alpha"][measure_name(odd)] == 74.5


def test_queries_on_an_absent_measure_return_no_rows(spark):
    from panelforge.operators import filters, regional
    from panelforge.plans.presets import LIFE_EXPECTANCY_TOTAL

    df = golden.panel(spark).where(~F.col("indicator_name").startswith("Life expectancy"))
    refined = zones.refine(zones.trusted_rows(df))
    total = measure_name(LIFE_EXPECTANCY_TOTAL)
    assert total not in refined.columns
    below = filters.below_threshold(refined, "Country", total, 70)
    assert below.columns == ["Country", total] and below.count() == 0
    gap = regional.gender_gap(refined, measure_name(I1), measure_name(I2))
    assert gap.count() == 0
