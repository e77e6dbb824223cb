"""Distributed operators checked against brute-force Python on small made-up inputs."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.operators.ordering import exact_quantiles, global_positions, ranked_distinct
from panelforge.operators.robust import trimmed_means


def _brute_trim(values, k=3.0, min_values=3):
    kept, rounds = list(values), 0
    while len(kept) >= min_values:
        m, s = statistics.mean(kept), statistics.stdev(kept)
        nxt = [v for v in kept if abs(v - m) <= k * s]
        if len(nxt) == len(kept):
            break
        kept, rounds = nxt, rounds + 1
    m = statistics.mean(kept) if kept else None
    s = statistics.stdev(kept) if len(kept) > 1 else None
    return len(kept), rounds, m, s


def test_trimmed_means_match_brute_force(spark):
    rng = random.Random(5)
    groups = {
        "flat": [10.0 + rng.random() for _ in range(40)],
        "outliers": [5.0 + rng.random() for _ in range(30)] + [500.0, 900.0, -400.0],
        "nested": [1.0] * 20 + [2.0] * 5 + [50.0, 51.0, 400.0, 10000.0],
        "tiny": [1.0, 2.0],
        "equal tenths": [0.1] * 101,
        "equal": [69.7] * 101,
        "equal after a trim": [0.1] * 200 + [9e5],
        "hot": [3.0 + rng.random() for _ in range(3000)] + [1e6],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("nulls", None), ("nulls", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    out = trimmed_means(df, "g", "v")
    got = {r["g"]: r for r in out.collect()}
    assert set(got) == set(groups) - {"tiny"}
    for g, vs in groups.items():
        if g not in got:
            continue
        n_kept, rounds, m, s = _brute_trim(vs)
        r = got[g]
        assert (r["n_all"], r["n_kept"], r["rounds"]) == (len(vs), n_kept, rounds), g
        assert r["mean"] == pytest.approx(m, rel=1e-9) and r["std"] == pytest.approx(s, rel=1e-9, abs=1e-12)


def test_global_positions_follow_sort_order(spark):
    rng = random.Random(1)
    vals = [rng.randint(0, 50) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int").repartition(7)
    rows = global_positions(df, [F.col("v"), F.col("i")], "pos").collect()
    order = sorted(range(len(vals)), key=lambda i: (vals[i], i))
    assert {r["i"]: r["pos"] for r in rows} == {i: p for p, i in enumerate(order)}


def test_ranked_distinct(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("C",)], "x string")
    assert [tuple(r) for r in ranked_distinct(df, "x").orderBy("position").collect()] == [(0, "C"), (1, "a"), (2, "b")]


def test_exact_quantiles_match_numpy_with_heavy_ties(spark):
    rng = random.Random(2)
    data = {
        "ties": [0.0] * 700 + [rng.random() * 100 for _ in range(300)],
        "one": [4.0],
        "two": [1.0, 3.0],
        "spread": [rng.gauss(0, 1) for _ in range(777)],
    }
    rows = [(g, v, rng.random()) for g, vs in data.items() for v in vs] + [("spread", None, 0.5)]
    df = spark.createDataFrame(rows, "g string, v double, tb double").repartition(6)
    quantiles = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"], F.col("tb"))
    got = {r["g"]: r for r in quantiles.collect()}
    for g, vs in data.items():
        want = np.percentile(np.array(vs), [25, 50, 75])
        assert [got[g]["a"], got[g]["b"], got[g]["c"]] == pytest.approx(list(want), rel=1e-12, abs=1e-12), g


def test_sketch_quartiles_meet_rank_bound_with_ties(spark):
    from panelforge.operators.profile import approx_quartiles

    rng = random.Random(6)
    vals = [0.0] * 600 + [round(rng.uniform(1, 100), 3) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in vals], "`Avg m` float")
    row = approx_quartiles(df).first()
    stored = sorted(float(np.float32(v)) for v in vals)
    n = len(stored)
    for q, v in zip((0.25, 0.5, 0.75), (row["p25"], row["p50"], row["p75"])):
        assert v in stored
        assert sum(x < v for x in stored) <= (q + 0.01) * n + 1
        assert sum(x <= v for x in stored) >= (q - 0.01) * n


def test_ancestors_end_below_a_cycle(spark):
    from panelforge.operators.hierarchy import ancestors

    rows = [("D", "District", "B"), ("B", "Province", "C"), ("C", "Province", "B"), ("X", "District", "Y"), ("Y", "Country", None)]
    areas = spark.createDataFrame(rows, "country_code string, level string, parent_code string")
    found = {tuple(r) for r in ancestors(areas).collect()}
    assert found == {("D", "B", 1), ("D", "C", 2), ("B", "C", 1), ("C", "B", 1), ("X", "Y", 1)}


def test_line_series_leaves_out_constant_measures(spark):
    from panelforge.operators.profile import line_series

    df = spark.createDataFrame([("b", 1.0, 5.0, None), ("a", None, 5.0, None), ("c", 0.0, 5.0, None)], "Country string, z float, y float, x float")
    assert [tuple(r) for r in line_series(df, "Country").collect()] == [("z", "a", None), ("z", "b", 1.0), ("z", "c", 0.0)]


def test_results_outlive_later_builds_and_failed_writes(spark, small_tables, tmp_path):
    from panelforge.plans import zone_jobs
    from panelforge.sources.zones import read_zone, write_zone

    first = zone_jobs.clean_panel_to_trusted(spark, small_tables)
    second = zone_jobs.refine_country_averages(spark, small_tables)
    assert first.count() > 0 and second.count() > 0
    zone = f"{tmp_path}/zone"
    write_zone(spark.range(5), zone)
    with pytest.raises(Exception, match="made to fail"):
        write_zone(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), zone)
    assert read_zone(spark, zone).count() == 5
    assert [p.name for p in tmp_path.iterdir()] == ["zone"]
