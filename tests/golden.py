"""A small raw panel with hand-derived expectations.

All names and numbers are made up for the tests. Four areas x six study
indicators plus a distractor; the values are chosen so a wrong year window,
a wrong null rule or a missing float rounding shows up in the averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from panelforge.plans.presets import STUDY_INDICATORS

YEARS = list(range(2011, 2025))
# (base, constant) per study indicator, in the preset's order.
LEVELS = [(70, 75), (60, 65), (65, 70), (100, 100), (200, 200), (1000, 16777217)]
DISTRACTOR = "Population, total"
AREAS = ["Alpha", "Beta, Rep.", "Delta", "Gamma"]


def _fmt(v):
    if v is None:
        return None
    return str(int(v)) if float(v).is_integer() else str(v)


def rows() -> list[tuple]:
    out = []
    for area in AREAS:
        for ind, (base, const) in zip(STUDY_INDICATORS, LEVELS):
            cells = {}
            for y in YEARS:
                if area == "Gamma":
                    v = None
                elif y in (2011, 2012):
                    v = -1
                elif y == 2023:
                    v = 9999
                elif y == 2024:
                    v = None
                elif area == "Alpha":
                    v = base + (y - 2013)
                elif area == "Beta, Rep.":
                    v = base + 10 + (y - 2013)
                else:
                    v = const
                cells[y] = v
            if area == "Beta, Rep." and ind == STUDY_INDICATORS[2]:
                cells[2015] = None
            if area == "Beta, Rep." and ind == STUDY_INDICATORS[0]:
                cells[2023] = None
            out.append((area, area[:3].upper(), ind, "CODE", *[_fmt(cells[y]) for y in YEARS]))
        out.append((area, area[:3].upper(), DISTRACTOR, "POP", *["1"] * len(YEARS)))
    return out


def schema() -> StructType:
    keys = ["country_name", "country_code", "indicator_name", "indicator_code"]
    return StructType([StructField(k, StringType()) for k in keys] + [StructField(str(y), StringType()) for y in YEARS])


def panel(spark: SparkSession, extra: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows() + (extra or []), schema())


def csv_text(trailing_comma: bool = False) -> str:
    """The panel as an export writes it: header row, every field quoted, empty means missing."""
    header = ["Country Name", "Country Code", "Indicator Name", "Indicator Code", *[str(y) for y in YEARS]]

    def line(fields):
        text = ",".join('"' + (f or "").replace('"', '""') + '"' for f in fields)
        return text + ("," if trailing_comma else "")

    return "\n".join([line(header)] + [line(r) for r in rows()]) + "\n"


# Expected refined averages per area, in the preset's indicator order.
EXPECTED = {
    "Alpha": [74.5, 64.5, 69.5, 104.5, 204.5, 1004.5],
    "Beta, Rep.": [84.5, 74.5, 0.0, 114.5, 214.5, 1014.5],
    "Delta": [75.0, 65.0, 70.0, 100.0, 200.0, 16777216.0],
    "Gamma": [0.0] * 6,
}
