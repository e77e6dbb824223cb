"""Cell parsing: only plain decimal numbers become values, on generated and hand-picked texts."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelforge.functions.cells import parse_decimal

PLAIN = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*")

# Texts a raw export can hold: numbers, the missing marker, junk and look-alikes.
PICKED = [
    "12", "-3.5", "+7", ".5", "5.", "  42  ", "\t1.25\n", "..", "..1", "", " ", "1e5", "1E-3", "NaN",
    "nan", "Infinity", "-Infinity", "inf", "0x1A", "1,000", "1 000", "--1", "+-1", "1.2.3", "1d", "1f",
    "٣", "１２", "12abc", None,
]


def _expected(text):
    if text is None or not PLAIN.fullmatch(text):
        return None
    return float(text.strip())


def _check(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_decimal(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _expected(t), repr(t)


def test_picked_texts(spark):
    _check(spark, PICKED)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="0123456789.+-eE \tNa", max_size=8), min_size=50, max_size=200))
def test_generated_texts(spark, texts):
    _check(spark, texts)
