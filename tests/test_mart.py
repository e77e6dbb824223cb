"""The observation mart: notes and countries reach the right observations; wide rows are stored as numbers."""

from __future__ import annotations

from panelforge.operators import mart


def test_observations_with_notes_are_stored_as_numbers(spark, monkeypatch):
    clean = spark.createDataFrame(
        [("Alpha", "A", "Births", "B", "1", "2"), ("West", "AW", "Births", "B", "..", "3"), ("Nowhere", None, "Births", "B", "4", None), ("Alpha", "A", "Odd", None, "5", "x")],
        "country_name string, country_code string, indicator_name string, indicator_code string, `2001` string, `2002` string",
    )
    economies = spark.createDataFrame(
        [("A", "Alpha", "Country", "North", "Low", None), ("AW", "West", "District", None, None, "A")],
        "country_code string, table_name string, level string, region string, income_group string, parent_code string",
    )
    series = spark.createDataFrame([("B", "People", "births")], "series_code string, topic string, unit_of_measure string")
    notes = [("a", "B", "YR2002", "revised"), ("A", "B", "2002", "estimate"), ("A", "C", "YR2001", "other series"), ("AW", "B", "YR2001", "no value")]
    footnotes = spark.createDataFrame(notes, "CountryCode string, SeriesCode string, Year string, DESCRIPTION string")
    stored, pin = [], mart.pin

    def kept(df):
        stored.append(df.schema)
        return pin(df)

    monkeypatch.setattr(mart, "pin", kept)
    published, held = mart.observation_mart(clean, economies, series, footnotes)
    assert {(r.country_name, r.year, r.value, r.country, r.notes) for r in published.collect()} == {
        ("Alpha", 2001, 1.0, "Alpha", 0), ("Alpha", 2002, 2.0, "Alpha", 2), ("West", 2002, 3.0, "Alpha", 0),
    }
    assert {(r.country_name, r.year, r.value, r.reason) for r in held.collect()} == {("Nowhere", 2001, 4.0, "unknown_area"), ("Alpha", 2001, 5.0, "unknown_series")}
    assert [f.dataType.simpleString() for f in stored[0] if "200" in f.name] == ["double", "double"]
