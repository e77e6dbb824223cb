"""Rank correlations and group comparisons against brute force, ties included."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from panelforge.operators.comparisons import compare_with_group, rank_correlations


def test_rank_correlation_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [("tied", float(rnd.choice([0, 0, 0, -0.0, 1, 2])), float(rnd.randrange(9))) for _ in range(400)]
    rows += [("spread", x := rnd.uniform(-5, 5), x**3 + rnd.gauss(0, 20)) for _ in range(100)]
    rows += [("falling", float(i), -1000.0**i) for i in range(5)]
    rows += [("constant", 1.0, float(i)) for i in range(5)] + [("two", 1.0, 2.0), ("two", 2.0, 1.0)]
    rows += [("gaps", 1.0, None), ("gaps", None, 1.0), ("gaps", 1.0, 1.0), (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "name string, a double, b double")
    got = {r["name"]: (r["pairs"], r["correlation"]) for r in rank_correlations(df, "name", "a", "b").collect()}
    assert set(got) == {"tied", "spread", "falling", "constant"}
    frame = pd.DataFrame(rows, columns=["name", "a", "b"])
    for name in ("tied", "spread", "falling"):
        own = frame[frame.name == name]
        assert got[name] == (len(own), pytest.approx((own.a + 0.0).rank().corr(own.b.rank()), abs=1e-12))
    assert got["constant"] == (5, None)


def test_rows_against_their_group(spark):
    rows = [("a", "low", 2.0), ("b", "low", 4.0), ("c", "low", 2.0), ("d", "low", 8.0), ("e", "high", 5.0)]
    df = spark.createDataFrame(rows, "name string, income string, value float")
    got = {r["name"]: tuple(r)[3:] for r in compare_with_group(df, ["income"], "value").collect()}
    assert got == {"a": (4, 4.0, 0.5, 1), "c": (4, 4.0, 0.5, 1), "b": (4, 4.0, 1.0, 3), "d": (4, 4.0, 2.0, 4), "e": (1, 5.0, 1.0, 1)}
    assert compare_with_group(df.limit(0), ["income"], "value").count() == 0
