"""Helpers for tests: a local session and result comparison with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb

TABLES = ("panel", "economies", "series", "footnotes", "release_archives", "api_requests")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def local_session():
    """A small local session with its own checkpoint folder, UI off, UTC time."""
    os.environ.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from pyspark.sql import SparkSession

    return (
        SparkSession.builder.master("local[4]")
        .appName("panelforge-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over views of the tables in ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def _key(row) -> tuple:
    return tuple(("f", _norm(v, 6)) if isinstance(v, float) else ("v", str(_norm(v, 6))) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return _norm(a, 12) == _norm(b, 12)


def compare(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare a Spark result with reference SQL as multisets; floats match to a relative tolerance."""
    names, expected = duck_rows(tables_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != names:
        return False, f"columns differ: {spark_df.columns} vs {names}"
    if len(got) != len(expected):
        return False, f"{len(got)} rows vs {len(expected)} expected"
    a = sorted(got, key=_key)
    b = sorted((tuple(r) for r in expected), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v, rel) for u, v in zip(x, y)):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, f"{len(got)} rows match"
