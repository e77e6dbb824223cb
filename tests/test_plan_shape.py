"""Plan shape: the refine step shuffles once and runs no Python; filters reach the scan."""

from __future__ import annotations

import golden

from panelforge.operators import filters
from panelforge.plans import zones
from panelforge.plans.presets import LIFE_EXPECTANCY_TOTAL, measure_name
from panelforge.sources.zones import read_zone, register_table, write_zone


def _plan(df) -> str:
    """The executed physical plan; with adaptive execution, only its final form."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_refine_has_one_exchange_and_no_python(spark, tmp_path):
    path = str(tmp_path / "trusted")
    write_zone(zones.trusted_rows(golden.panel(spark)), path)
    refined = zones.refine(read_zone(spark, path))
    refined.collect()
    plan = _plan(refined)
    assert plan.count("Exchange") == 1, plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_threshold_filter_is_pushed_into_the_scan(spark, tmp_path):
    path = str(tmp_path / "refined")
    write_zone(zones.refine(zones.trusted_rows(golden.panel(spark))), path)
    measure = measure_name(LIFE_EXPECTANCY_TOTAL)
    out = filters.below_threshold(read_zone(spark, path), "Country", measure, 70)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(" in plan and "LessThan(" in plan


def test_catalog_table_over_refined_zone(spark, tmp_path):
    path = str(tmp_path / "refined_sql")
    write_zone(zones.refine(zones.trusted_rows(golden.panel(spark))), path)
    name = register_table(spark, "tabla", path, database="indicators")
    measure = measure_name(LIFE_EXPECTANCY_TOTAL)
    rows = spark.sql(f"SELECT Country, `{measure.lower()}` FROM {name} WHERE `{measure.lower()}` < 70").collect()
    assert sorted(r[0] for r in rows) == ["Alpha", "Beta, Rep.", "Gamma"]
    write_zone(zones.refine(zones.trusted_rows(golden.panel(spark).where("country_name <> 'Gamma'"))), path)
    assert spark.table(name).count() == 4
    assert spark.table(register_table(spark, "tabla", path, database="indicators")).count() == 3


def test_interpolation_window_reuses_the_validation_shuffle(spark, small_tables):
    from panelforge.plans import series_jobs

    df = series_jobs.impute_missing_years(spark, small_tables)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert plan.count("Exchange") == 1 and "Window" not in plan, plan
