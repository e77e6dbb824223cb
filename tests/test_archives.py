"""Archive landing, snapshot choice, stream landing and zone refresh on made-up archives."""

from __future__ import annotations

import datetime
import io
import os
import zipfile

import golden

from panelforge.plans import archive_jobs
from panelforge.sources.archives import land_archives
from panelforge.sources.zones import read_zone
from panelforge.streaming.landing import stream_land_archives
from panelforge.streaming.refresh import refresh_zones


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


GOOD = _zip({"IndicatorsData.csv": golden.csv_text().encode(), "meta/notes.csv": b"note\n"})
UNSAFE = _zip({"IndicatorsData.csv": b"x\n", "../escape.csv": b"oops\n"})


def _archives(spark, entries):
    rows = [(p, datetime.datetime(2026, 1, 5 + i), len(c), bytearray(c)) for i, (p, c) in enumerate(entries)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_landing_manifest(spark, tmp_path):
    dest = str(tmp_path / "raw")
    df = _archives(
        spark,
        [
            ("file:/landing/snapshot=20260101T000000-000001/release.zip", GOOD),
            ("file:/landing/snapshot=20260101T000000-000001/release (1).zip", GOOD),
            ("file:/landing/snapshot=20260102T000000-000002/bad.zip", b"PK"),
            ("file:/landing/snapshot=20260103T000000-000003/release.zip", UNSAFE),
        ],
    )
    rows = land_archives(df, dest).collect()
    ok = [r for r in rows if r["ok"]]
    assert len(ok) == 5 and len(rows) == 7
    bad = [r for r in rows if r["archive"].endswith("bad.zip")]
    assert len(bad) == 1 and bad[0]["member"] is None and not bad[0]["ok"]
    escape = [r for r in rows if r["member"] == "../escape.csv"]
    assert escape and escape[0]["dest"] is None and not escape[0]["ok"]
    assert not os.path.exists(tmp_path / "escape.csv")
    assert os.path.exists(tmp_path / "raw" / "20260101T000000-000001" / "meta" / "notes.csv")
    assert not any(p.endswith(".zip") for _, _, files in os.walk(dest) for p in files)
    again = land_archives(df, dest).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)
    summary = archive_jobs.ingest_summary(spark.createDataFrame(rows)).first()
    assert (summary["landed"], summary["failed"], summary["succeeded"]) == (5, 2, False)


def test_newest_valid_snapshot(spark):
    df = _archives(
        spark,
        [
            ("file:/l/snapshot=20260301T000000-000003/release.zip", UNSAFE),
            ("file:/l/snapshot=20260201T000000-000002/release.zip", GOOD),
            ("file:/l/snapshot=20260201T000000-000002/a.zip", GOOD),
            ("file:/l/snapshot=20260401T000000-000004/bad.zip", b"PK"),
        ],
    )
    row = archive_jobs.newest_valid_snapshot(df).first()
    assert row["snapshot_id"] == "20260201T000000-000002"
    assert row["archive"] == "file:/l/snapshot=20260201T000000-000002/a.zip"


def test_rebuild_skipped_on_failure_and_done_otherwise(spark, tmp_path):
    ok = _archives(spark, [("file:/l/snapshot=20260201T000000-000002/release.zip", GOOD)])
    args = [str(tmp_path / n) for n in ("raw", "manifest", "trusted", "refined")]
    row = archive_jobs.ingest_and_rebuild(spark, ok, *args).first()
    assert (row["landed"], row["failed"], row["rebuilt"]) == (2, 0, True)
    refined = read_zone(spark, args[3])
    assert refined.count() == 4
    failing = _archives(spark, [("file:/l/snapshot=20260301T000000-000003/bad.zip", b"PK")])
    before = sorted(map(tuple, refined.collect()))
    row = archive_jobs.ingest_and_rebuild(spark, failing, *args).first()
    assert row["rebuilt"] is False
    assert sorted(map(tuple, read_zone(spark, args[3]).collect())) == before


def _drop(landing, rel, data, when):
    path = os.path.join(landing, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    os.utime(path, (when, when))


def test_stream_landing_is_exactly_once_across_restarts(spark, tmp_path):
    landing, dest = str(tmp_path / "landing"), str(tmp_path / "raw")
    manifest, checkpoint = str(tmp_path / "manifest"), str(tmp_path / "checkpoint")
    _drop(landing, "snapshot=20260101T000000-000001/release.zip", GOOD, 1_700_000_000)
    _drop(landing, "snapshot=20260102T000000-000002/bad.zip", b"PK", 1_700_000_100)
    first = stream_land_archives(spark, landing, dest, manifest, checkpoint).collect()
    assert len(first) == 3
    _drop(landing, "snapshot=20260103T000000-000003/release.zip", UNSAFE, 1_700_000_200)
    second = stream_land_archives(spark, landing, dest, manifest, checkpoint).collect()
    assert len(second) == 5
    third = stream_land_archives(spark, landing, dest, manifest, checkpoint).collect()
    assert sorted(map(str, third)) == sorted(map(str, second))


def test_refresh_uses_newest_snapshot_only(spark, tmp_path):
    raw, trusted, refined, checkpoint = (str(tmp_path / n) for n in ("raw", "trusted", "refined", "cp"))

    def land(snapshot, text):
        os.makedirs(os.path.join(raw, snapshot), exist_ok=True)
        with open(os.path.join(raw, snapshot, "IndicatorsData.csv"), "w") as f:
            f.write(text)

    land("20260101T000000-000001", golden.csv_text())
    assert refresh_zones(spark, raw, trusted, refined, checkpoint) == ["20260101T000000-000001"]
    assert refresh_zones(spark, raw, trusted, refined, checkpoint) == []
    land("20260301T000000-000003", golden.csv_text(trailing_comma=True))
    assert refresh_zones(spark, raw, trusted, refined, checkpoint) == ["20260301T000000-000003"]
    after_three = sorted(map(tuple, read_zone(spark, refined).collect()))
    land("20260201T000000-000002", golden.csv_text())
    assert refresh_zones(spark, raw, trusted, refined, checkpoint) == []
    assert sorted(map(tuple, read_zone(spark, refined).collect())) == after_three



def test_landing_by_path_equals_landing_by_content(spark, tmp_path):
    from panelforge.sources.archives import land_archive_files

    landing = str(tmp_path / "landing")
    _drop(landing, "snapshot=20260101T000000-000001/release (1).zip", GOOD, 1_700_000_000)
    _drop(landing, "snapshot=20260102T000000-000002/bad.zip", b"PK", 1_700_000_100)
    _drop(landing, "snapshot=20260103T000000-000003/release.zip", UNSAFE, 1_700_000_200)
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    by_path = land_archive_files(listing.select("path"), str(tmp_path / "a")).collect()
    by_content = land_archives(listing.select("path", "content"), str(tmp_path / "b")).collect()
    key = lambda r: (r["archive"], r["member"] or "", r["bytes"] or -1, r["ok"])
    assert sorted(map(key, by_path)) == sorted(map(key, by_content))
    assert len(by_path) == 5
