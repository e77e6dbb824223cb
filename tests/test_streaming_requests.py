"""The hourly request stream equals the same count over the table at rest, across restarts."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from panelforge.streaming.requests import run_hourly_request_volume

ROUTES = ["/", "/default/all-countries-data-column", "/default/available-data-columns"]


def _log(seed=9, n=400):
    """A made-up request log: mostly in order, some rows up to two hours late, some retries."""
    rng = random.Random(seed)
    start = datetime.datetime(2026, 1, 5)
    rows, t = [], start
    for i in range(n):
        t += datetime.timedelta(minutes=rng.randint(1, 20))
        at = t - datetime.timedelta(minutes=rng.randint(0, 110)) if rng.random() < 0.1 else t
        rows.append((i, at, rng.choice(ROUTES), None, "c1"))
        if rng.random() < 0.05:
            rows.append((i, at, rows[-1][2], None, "c1"))
    return rows


def _write(folder, name, rows, when):
    table = pa.table(
        {
            "request_id": pa.array([r[0] for r in rows], pa.int64()),
            "received_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
            "route": pa.array([r[2] for r in rows], pa.string()),
            "column_param": pa.array([r[3] for r in rows], pa.string()),
            "client_id": pa.array([r[4] for r in rows], pa.string()),
        }
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (when, when))


def _expected(rows):
    unique = {(r[0], r[1], r[2]) for r in rows}
    return Counter((r[1].replace(minute=0, second=0, microsecond=0), r[2]) for r in unique)


def test_stream_counts_equal_batch_counts_across_restarts(spark, tmp_path):
    rows = _log()
    feed, sink, cp = (str(tmp_path / n) for n in ("feed", "sink", "cp"))
    os.makedirs(feed)
    half = len(rows) // 2
    _write(feed, "a.parquet", rows[:half], 1_700_000_000)
    run_hourly_request_volume(spark, feed, sink, cp)
    _write(feed, "b.parquet", rows[half:], 1_700_000_100)
    run_hourly_request_volume(spark, feed, sink, cp)
    # Heartbeat: a route-less row far past the end moves event time so the last windows close.
    last = max(r[1] for r in rows) + datetime.timedelta(hours=4)
    _write(feed, "c.parquet", [(-1, last, None, None, "beat")], 1_700_000_200)
    out = run_hourly_request_volume(spark, feed, sink, cp).collect()
    got = Counter()
    for r in out:
        got[(r["window_start"], r["route"])] += r["requests"]
    assert got == _expected(rows)
    assert len(out) == len(got), "each window emitted once"
