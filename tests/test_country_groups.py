"""Figures of country groups: right values, and only rows of countries and groups are stored on the way."""

from __future__ import annotations

from panelforge.operators import country_groups
from panelforge.plans import country_jobs


def test_districts_are_left_out_before_anything_is_stored(spark, tmp_path, monkeypatch):
    districts = [f"District {i}" for i in range(60)]
    areas = [("Alpha", "Country", "North", "Low"), ("Beta", "Country", "North", None)] + [(d, "District", "North", None) for d in districts]
    cells = [("Alpha", "1", "5"), ("Beta", "2", ".."), ("North", "9", None)] + [(d, "100", "100") for d in districts]
    tables = {
        "economies": (areas, "table_name string, level string, region string, income_group string"),
        "panel": ([(name, "Births", a, b) for name, a, b in cells], "country_name string, indicator_name string, y2001 string, y2002 string"),
        "series": ([("Births", "Sum")], "indicator_name string, aggregation_method string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    stored, pin = [], country_groups.pin

    def counted(df):
        stored.append(pin(df))
        return stored[-1]

    monkeypatch.setattr(country_groups, "pin", counted)
    got = {(r.group_name, r.year): (r.value, r.countries, r.members, r.reported) for r in country_jobs.aggregate_country_groups(spark, str(tmp_path)).collect()}
    assert got == {
        ("North", 2001): (3.0, 2, 2, 9.0),
        ("North", 2002): (5.0, 1, 2, None),
        ("Low", 2001): (1.0, 1, 1, None),
        ("Low", 2002): (5.0, 1, 1, None),
        ("World", 2001): (3.0, 2, 2, None),
        ("World", 2002): (5.0, 1, 2, None),
    }
    assert max(df.count() for df in stored) < len(districts)
