"""Zones change at once and as a whole, and failed builds leave readers what they had."""

from __future__ import annotations

import os
import time
from datetime import timedelta

import golden
import pytest
from pyspark.sql import functions as F

from panelforge.plans import zones
from panelforge.sources.zones import expired_versions, read_zone, write_tables, write_zone, zone_status


def _ids(df):
    return sorted(row[0] for row in df.collect())


def _failing(spark):
    return spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))


def test_a_reader_keeps_its_version_while_the_zone_is_replaced(spark, tmp_path):
    path = str(tmp_path / "zone")
    write_zone(spark.range(5), path)
    opened = read_zone(spark, path)
    write_zone(spark.range(2), path)
    assert (opened.count(), read_zone(spark, path).count()) == (5, 2)
    write_zone(read_zone(spark, path).union(spark.range(7, 8)), path)
    assert _ids(read_zone(spark, path)) == [0, 1, 7]


def test_tables_of_a_zone_change_together_or_not_at_all(spark, tmp_path):
    path = str(tmp_path / "zone")
    write_tables({"rows": spark.range(1), "quarantine": spark.range(2)}, path)
    with pytest.raises(Exception, match="made to fail"):
        write_tables({"rows": spark.range(9), "quarantine": _failing(spark)}, path)
    assert [read_zone(spark, path, table=t).count() for t in ("rows", "quarantine")] == [1, 2]
    assert zone_status(spark, path, "other") == "missing"


def test_a_zone_whose_first_write_failed_is_missing(spark, tmp_path):
    path = str(tmp_path / "zone")
    with pytest.raises(Exception, match="made to fail"):
        write_zone(_failing(spark), path)
    assert zone_status(spark, path) == "missing"
    write_zone(spark.range(0), path)
    assert zone_status(spark, path) == "empty"


def test_versions_replaced_long_ago_go_and_recent_ones_stay(spark, tmp_path):
    path = str(tmp_path / "zone")
    old, replaced = write_zone(spark.range(1), path), write_zone(spark.range(2), path)
    time.sleep(1.1)
    write_zone(spark.range(3), path)
    assert not expired_versions(spark, path) and len(expired_versions(spark, path, timedelta(seconds=0.5))) == 1
    current = write_zone(spark.range(4), path, keep=timedelta(seconds=0.5))
    assert [replaced.count(), current.count()] == [2, 4]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        old.collect()


def test_versions_of_other_runs_are_listed_and_never_removed(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "zone")
    write_zone(spark.range(1), path)
    monkeypatch.setattr("panelforge.sources.zones._made_here", set())  # as if an earlier run had written it
    write_zone(spark.range(2), path)
    time.sleep(0.1)
    write_zone(spark.range(3), path, keep=timedelta(0))
    (expired,) = expired_versions(spark, path, timedelta(0))
    assert os.path.isdir(expired)


def test_build_stops_at_the_first_failed_stage(spark, tmp_path, monkeypatch):
    paths = [str(tmp_path / n) for n in ("trusted", "refined")]
    conflicting = [("Alpha", "ALP", golden.STUDY_INDICATORS[0], "CODE", *["1"] * len(golden.YEARS))]
    sizes = zones.zone_sizes(zones.build_zones(spark, golden.panel(spark, conflicting), *paths))
    assert sorted(map(tuple, sizes.collect())) == [("quarantine", 2, 15), ("refined", 4, 7), ("trusted", 25, 13)]

    gap = golden.panel(spark).drop("2016")
    with pytest.raises(ValueError, match="consecutive"):
        zones.build_zones(spark, gap, *paths)
    assert [read_zone(spark, p).count() for p in paths] == [25, 4]

    monkeypatch.setattr(zones, "quarantine", lambda trusted: _failing(trusted.sparkSession))
    with pytest.raises(Exception, match="made to fail"):
        zones.build_zones(spark, golden.panel(spark).where("country_name <> 'Gamma'"), *paths)
    assert [read_zone(spark, p).count() for p in paths] == [18, 4]
    assert read_zone(spark, paths[1], table="quarantine").count() == 2
