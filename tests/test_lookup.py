"""Measure lookups, request resolution and JSON records on the hand-made refined table."""

from __future__ import annotations

import json

import golden
import pytest

from panelforge.operators import lookup
from panelforge.plans import zones
from panelforge.sources.records import to_json_records
from panelforge.sources.zones import ZoneError, read_zone, zone_status


@pytest.fixture(scope="module")
def refined(spark):
    return zones.refine(zones.trusted_rows(golden.panel(spark)))


def test_loose_name_resolves_to_stored_name(refined):
    out = lookup.lookup_measure(refined, "  avg NUMBER of infant deaths ")
    assert out.columns == ["Country", "Avg Number of infant deaths"] and out.count() == 4


@pytest.mark.parametrize("name", [None, ""])
def test_missing_name_is_a_usage_error(refined, name):
    with pytest.raises(ValueError):
        lookup.lookup_measure(refined, name)


def test_key_is_not_a_measure(refined):
    with pytest.raises(ValueError):
        lookup.lookup_measure(refined, "country")


@pytest.mark.parametrize("name", ["unknown", "   "])
def test_unknown_name_lists_measures(refined, name):
    with pytest.raises(KeyError) as err:
        lookup.lookup_measure(refined, name)
    assert "Avg Number of infant deaths" in str(err.value)


def test_available_measures(refined):
    rows = lookup.available_measures(refined).collect()
    assert [r["position"] for r in rows] == list(range(6))
    assert rows[0]["column_name"] == "Avg Life expectancy at birth, female (years)"


def test_zone_without_key_is_rejected(spark, tmp_path):
    spark.createDataFrame([(1,)], "x int").write.parquet(str(tmp_path / "z"))
    with pytest.raises(ZoneError):
        read_zone(spark, str(tmp_path / "z"), require=("Country",))


def test_request_outcomes(spark, refined):
    # Made-up request log rows covering every outcome.
    rows = [
        (1, "/", None),
        (2, "/default/available-data-columns", None),
        (3, "/default/all-countries-data-column", None),
        (4, "/default/all-countries-data-column", ""),
        (5, "/default/all-countries-data-column", "\t COUNTRY  "),
        (6, "/default/all-countries-data-column", " avg number of infant deaths\t"),
        (7, "/default/all-countries-data-column", "   "),
        (8, "/default/all-countries-data-column", "Avg Life expectancy at birth,  total (years)"),
    ]
    df = spark.createDataFrame(rows, "request_id long, route string, column_param string").selectExpr(
        "request_id", "timestamp'2026-01-05 00:00:00' AS received_at", "route", "column_param"
    )
    got = {r["request_id"]: (r["outcome"], r["measure"]) for r in lookup.resolve_requests(df, refined.columns).collect()}
    assert got == {
        1: ("greeting", None),
        2: ("listing", None),
        3: ("missing", None),
        4: ("missing", None),
        5: ("key_column", None),
        6: ("ok", "Avg Number of infant deaths"),
        7: ("not_found", None),
        8: ("not_found", None),
    }


def test_json_record_round_trip(refined):
    rows = {r["Country"]: json.loads(r["record"]) for r in to_json_records(refined, key="Country").collect()}
    alpha = rows["Alpha"]
    assert list(alpha)[0] == "Country" and alpha["Avg Number of infant deaths"] == 1004.5
    back = {k: v for k, v in alpha.items() if k != "Country"}
    assert back == {k: v for k, v in next(r for r in refined.collect() if r["Country"] == "Alpha").asDict().items() if k != "Country"}


def test_json_keeps_nulls(spark):
    df = spark.createDataFrame([("A", None)], "Country string, `Avg x` float")
    assert json.loads(to_json_records(df).first()["record"]) == {"Country": "A", "Avg x": None}


def test_zone_status_tells_inputs_apart(spark, tmp_path):
    assert zone_status(spark, str(tmp_path / "nothing")) == "missing"
    spark.createDataFrame([], "Country string").write.parquet(str(tmp_path / "empty"))
    assert zone_status(spark, str(tmp_path / "empty")) == "empty"
    spark.createDataFrame([("A",)], "Country string").write.parquet(str(tmp_path / "full"))
    assert zone_status(spark, str(tmp_path / "full")) == "ok"
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not parquet")  # deliberately corrupt, made up for the test
    assert zone_status(spark, str(tmp_path / "broken")) == "unreadable"
