"""Properties of the zone build: ignored inputs stay ignored, rebuilds are idempotent, means are exact."""

from __future__ import annotations

import random

import golden
from pyspark.sql import functions as F

from panelforge.operators import means
from panelforge.plans import zones


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_excluded_year_changes_nothing(spark):
    base = golden.panel(spark)
    shifted = base.withColumn("2023", F.lit("123456"))
    a = zones.refine(zones.trusted_rows(base))
    b = zones.refine(zones.trusted_rows(shifted))
    assert _sorted(a) == _sorted(b)


def test_rebuild_gives_the_same_tables(spark, tmp_path):
    paths = [str(tmp_path / n) for n in ("trusted", "refined")]
    first, second = (zones.build_zones(spark, golden.panel(spark), *paths) for _ in range(2))
    assert first["refined"].count() and not first["quarantine"].count()
    for name, df in first.items():
        assert _sorted(df) == _sorted(second[name])


def test_period_means_match_python_on_random_rows(spark):
    rng = random.Random(8)
    years = [str(y) for y in range(2013, 2024)]
    rows = []
    for i in range(300):
        cells = [None if rng.random() < 0.15 else round(rng.uniform(-50, 5000), 3) for _ in years]
        rows.append((f"e{i}", "ind", *cells))
    schema = "country_name string, indicator_name string, " + ", ".join(f"`{y}` double" for y in years)
    df = spark.createDataFrame(rows, schema)
    strict = {r["country_name"]: r["avg"] for r in means.period_mean(df, years).collect()}
    skip = {r["country_name"]: (r["avg"], r["n"]) for r in means.period_mean(df, years, nulls="skip", count_out="n").collect()}
    for name, _, *cells in rows:
        window = cells[:-1]
        total = 0.0
        for v in window:
            total = None if total is None or v is None else total + v
        assert strict[name] == (None if total is None else total / 10.0)
        present = [v for v in window if v is not None]
        expected = (sum(present, 0.0) / len(present)) if present else None
        got = skip[name]
        assert got[1] == len(present)
        assert (got[0] is None and expected is None) or abs(got[0] - expected) <= 1e-9 * max(1.0, abs(expected))
