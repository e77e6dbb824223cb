"""The history of releases on archives made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime
import io
import zipfile

import pytest

from panelforge.plans import release_jobs

HEADER = "Country Name,Country Code,Indicator Name,Indicator Code,2010,2011,2012,\n"
FIRST = HEADER + '"A, ""x""",AAA,Births,B,9,1.0,,\nB,BBB,Births,B,9,5,..,\nC,CCC,Births,B,9,7,7,\nC,CCC,Births,B,9,7,7,\n'
SECOND = HEADER + "B,BBB,Births,B,9,5.5,6,\nC,CCC,Births,B,9,1,1,\nC,CCC,Births,B,9,2,1,\n,NUL,Births,B,9,1,1,\n"
THIRD = HEADER.replace("2012", "2013") + '"A, ""x""",AAA,Births,B,9,1,3,\nB,BBB,Births,B,9,,6,\nC,CCC,Births,B,9,7,,\n'


def _archive(number: int, text: str | None, name: str = "release.zip", member: str = "IndicatorsData.csv"):
    content = io.BytesIO()
    if text is not None:
        with zipfile.ZipFile(content, "w") as zf:
            zf.writestr(member, text)
    path = f"file:/landing/snapshot=2026010{number}T000000-00000{number}/{name}"
    return path, datetime.datetime(2026, 1, number), len(content.getvalue()), bytearray(content.getvalue())


ARCHIVES = [
    _archive(3, THIRD), _archive(1, FIRST), _archive(1, FIRST, "release (1).zip"), _archive(2, SECOND), _archive(2, SECOND),
    _archive(4, None), _archive(5, FIRST, member="other.csv"), _archive(6, HEADER),
]


@pytest.fixture(scope="module")
def landed(spark):
    return lambda rows: spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


@pytest.fixture(scope="module")
def history(landed, tmp_path_factory):
    return release_jobs.append_releases(landed(ARCHIVES), str(tmp_path_factory.mktemp("history") / "all"))


def _rows(df):
    return sorted(map(str, df.collect()))


def test_any_order_and_number_of_runs_gives_the_same_history(landed, history, tmp_path):
    assert history.count() == 4 + 4 + 3
    first = history.where("country_code = 'AAA' and snapshot_id like '20260101%'").first()
    assert (first["country_name"], first["2011"], first["2012"], first["2013"]) == ('A, "x"', 1.0, None, None)
    path = str(tmp_path / "steps")
    assert release_jobs.append_releases(landed([]), path).count() == 0
    for part in (ARCHIVES[3:], ARCHIVES[:3], ARCHIVES):
        steps = release_jobs.append_releases(landed(part), path)
    assert _rows(steps) == _rows(history)


def test_newest_value_wins_and_gaps_remove_nothing(history):
    got = {(r["country_name"][0], r["year"]): (r["value"], r["snapshot_id"][7], r["releases"]) for r in release_jobs.newest_values(history).collect()}
    assert got == {
        ("A", 2011): (1.0, "3", 2), ("A", 2013): (3.0, "3", 1), ("B", 2011): (5.5, "2", 2), ("B", 2012): (6.0, "2", 1),
        ("B", 2013): (6.0, "3", 1), ("C", 2011): (7.0, "3", 2), ("C", 2012): (7.0, "1", 1),
    }


def test_changes_against_the_previous_release_that_holds_the_pair(history):
    got = {
        (r["country_name"][0], r["snapshot_id"][7], r["previous_id"][7], r["year"]): (r["old_value"], r["new_value"], r["kind"])
        for r in release_jobs.changed_values(history).collect()
    }
    assert got == {
        ("A", "3", "1", 2013): (None, 3.0, "added"),
        ("B", "2", "1", 2011): (5.0, 5.5, "revised"), ("B", "2", "1", 2012): (None, 6.0, "added"),
        ("B", "3", "2", 2011): (5.5, None, "withdrawn"), ("B", "3", "2", 2012): (6.0, None, "withdrawn"),
        ("B", "3", "2", 2013): (None, 6.0, "added"), ("C", "3", "1", 2012): (7.0, None, "withdrawn"),
    }
