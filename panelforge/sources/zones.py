"""The storage zones: raw, trusted and refined Parquet datasets.

A zone is a folder of versions. Every write stores a version of its own and
then publishes it with one empty file, so the zone changes at once and as a
whole; a zone may hold several tables, which change together. A reader stays
with the version that was newest when it opened the zone::

    <zone>/_published/00000007.<version>      the greatest number is the current version
    <zone>/<version>/<table>/part-*.parquet

A folder that holds Parquet files and no versions is read as it is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelforge.functions.names import quote

#: Name of a zone's main table.
ROWS = "rows"
#: How long a replaced version stays for the readers that still use it.
KEEP_REPLACED = timedelta(days=7)
_POINTERS = "_published"
#: Version folders that this process made; it never removes any other.
_made_here: set[str] = set()


class ZoneError(RuntimeError):
    """A zone is missing, unreadable or lacks a required column."""


def _storage(spark: SparkSession, path: str) -> tuple:
    """The cluster's file system client for ``path`` and the path in its own type."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _pointers(spark: SparkSession, zone: str) -> list[tuple[str, int]]:
    """Name and time (in ms) of every publication of a zone, oldest first."""
    files, folder = _storage(spark, f"{zone}/{_POINTERS}")
    if not files.exists(folder):
        return []
    found = [(status.getPath().getName(), status.getModificationTime()) for status in files.listStatus(folder)]
    return sorted(found, key=lambda pointer: (int(pointer[0].split(".")[0]), pointer[0]))


def zone_location(spark: SparkSession, path: str, table: str = ROWS) -> str:
    """Folder of the Parquet files that a reader of the zone gets now."""
    zone = path.rstrip("/")
    published = _pointers(spark, zone)
    if published:
        return f"{zone}/{published[-1][0].split('.')[1]}/{table}"
    files, pointers = _storage(spark, f"{zone}/{_POINTERS}")
    # Without a publication, a folder of versions holds nothing yet; any other folder is plain Parquet.
    return f"{pointers}/none" if files.exists(pointers) or table != ROWS else zone


def read_zone(spark: SparkSession, path: str, require: Sequence[str] = (), table: str = ROWS) -> DataFrame:
    """Read a zone's current version; fail when it cannot be read or lacks a required column."""
    try:
        df = spark.read.parquet(zone_location(spark, path, table))
    except Exception as exc:
        raise ZoneError(f"cannot read zone at {path}: {exc}") from exc
    missing = [c for c in require if c not in df.columns]
    if missing:
        raise ZoneError(f"zone at {path} lacks required columns {missing}")
    return df


def zone_status(spark: SparkSession, path: str, table: str = ROWS) -> str:
    """``missing``, ``unreadable``, ``empty`` or ``ok`` for a table of the zone at ``path``.

    Existence is checked with the cluster's file system client; readability
    by resolving the Parquet schema; emptiness by looking for a single row.
    """
    location = zone_location(spark, path, table)
    files, folder = _storage(spark, location)
    if not files.exists(folder):
        return "missing"
    try:
        df = spark.read.parquet(location)
        has_row = df.limit(1).count() > 0
    except Exception:
        return "unreadable"
    return "ok" if has_row else "empty"


def write_tables(tables: Mapping[str, DataFrame], path: str, keep: timedelta = KEEP_REPLACED) -> dict[str, DataFrame]:
    """Replace the zone at ``path`` with ``tables``, all at once; return them as stored.

    Each table is written once, as unpartitioned Parquet. When a write fails,
    the zone stays as it was. Of two writers at a time, the one that
    publishes last wins whole. Versions that this process wrote are removed
    once they have been replaced for longer than ``keep``; those of earlier
    runs are left to :func:`expired_versions`.
    """
    spark, zone = next(iter(tables.values())).sparkSession, path.rstrip("/")
    version = uuid4().hex
    files, folder = _storage(spark, f"{zone}/{version}")
    files.mkdirs(_storage(spark, f"{zone}/{_POINTERS}")[1])
    try:
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}")
    except BaseException:
        files.delete(folder, True)
        raise
    published = _pointers(spark, zone)
    number = int(published[-1][0].split(".")[0]) + 1 if published else 1
    files.create(_storage(spark, f"{zone}/{_POINTERS}/{number:08d}.{version}")[1], False).close()
    _made_here.add(f"{zone}/{version}")
    for old in _made_here.intersection(expired_versions(spark, zone, keep)):
        files.delete(_storage(spark, old)[1], True)
        _made_here.remove(old)
    return {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in tables.items()}


def write_zone(df: DataFrame, path: str, keep: timedelta = KEEP_REPLACED) -> DataFrame:
    """Replace the zone at ``path`` with one table; return it as stored (see :func:`write_tables`)."""
    return write_tables({ROWS: df}, path, keep)[ROWS]


def expired_versions(spark: SparkSession, path: str, keep: timedelta = KEEP_REPLACED) -> list[str]:
    """Version folders of a zone, of any run, that were replaced more than ``keep`` before its newest version.

    No new reader opens them. This lists them for whoever cleans the storage
    and removes nothing.
    """
    zone = path.rstrip("/")
    published = _pointers(spark, zone)
    oldest = published[-1][1] - keep.total_seconds() * 1000 if published else 0
    replaced = zip(published, published[1:], strict=False)
    folders = [f"{zone}/{name.split('.')[1]}" for (name, _), (_, successor_at) in replaced if successor_at < oldest]
    return [f for f in folders if _storage(spark, f)[0].exists(_storage(spark, f)[1])]


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | None = None,
    database: str | None = None,
) -> str:
    """Expose a zone to SQL as an external Parquet table without copying it.

    ``name`` may be qualified with ``database``; the database is created when
    absent. With ``schema`` the declared columns are applied on read, as a
    fixed catalog definition does. The table shows the version that is current
    now; register it again after the zone is replaced. Returns the qualified
    table name.
    """
    qualified = quote(name)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
        qualified = f"{quote(database)}.{quote(name)}"
    location = zone_location(spark, path).replace("'", "\\'")
    columns = ""
    if schema is not None:
        columns = "(" + ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields) + ") "
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} {columns}USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(qualified)
    return qualified
