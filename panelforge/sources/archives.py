"""Release archives: ZIP files landed with a binary-file listing.

An archive row carries ``path`` and ``content`` as Spark's ``binaryFile``
source gives them. Expanding an archive needs per-file Python (ZIP is not
splittable and Spark has no ZIP reader), so :func:`land_archives` runs a small
function on the executors with ``mapInPandas``: each task expands its own
archives straight into the raw zone and emits one manifest row per member,
or one row per archive that does not open. Nothing but the manifest returns
to Spark, and nothing reaches the driver.

Members are written to a temporary name and then moved into place, so a
task that is retried after an executor loss rewrites the same files.

The executor functions use only the standard library, pandas and pyarrow,
so this module is shipped to the Python workers by value: the package does
not have to be installed on the executors.
"""

from __future__ import annotations

import csv
import io
import posixpath
import sys
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from itertools import batched

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "archive string, member string, dest string, bytes bigint, ok boolean, error string"
# Columns of Spark's binaryFile source, declared so file streams need no inference.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
VALIDITY_SCHEMA = "path string, opens boolean, has_panel boolean, unsafe_members int"

# Name of the panel member inside a release archive.
PANEL_MEMBER = "IndicatorsData.csv"
# Names of the panel file's first four fields, and rows of it that leave a task at once.
PANEL_KEYS = ("country_name", "country_code", "indicator_name", "indicator_code")
PANEL_BATCH = 20_000


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def snapshot_id(path: Column) -> Column:
    """Snapshot id of an archive path: the text after ``snapshot=`` up to the next ``/``."""
    return F.nullif(F.regexp_extract(path, r"snapshot=([^/]*)", 1), F.lit(""))


def _snapshot_of(path: str) -> str | None:
    marker = "snapshot="
    at = path.find(marker)
    if at < 0:
        return None
    rest = path[at + len(marker):]
    return rest.split("/", 1)[0] or None


def is_unsafe_member(name: str) -> bool:
    """True for an absolute member path or one with a ``..`` segment."""
    if name.startswith(("/", "\\")) or (len(name) > 1 and name[1] == ":"):
        return True
    parts = name.replace("\\", "/").split("/")
    return any(p == ".." for p in parts)


def _filesystem(root: str):
    """A pyarrow filesystem and the root path on it, for local paths or URIs."""
    from pyarrow import fs

    if "://" in root:
        return fs.FileSystem.from_uri(root)
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root[len("file:"):]
    return fs.LocalFileSystem(), root


def _open_zip(content: bytes) -> zipfile.ZipFile:
    return zipfile.ZipFile(io.BytesIO(content))


def _write_member(filesystem, zf: zipfile.ZipFile, info: zipfile.ZipInfo, target: str) -> None:
    parent = posixpath.dirname(target)
    filesystem.create_dir(parent, recursive=True)
    staging = f"{parent}/.{posixpath.basename(target)}.{uuid.uuid4().hex}.part"
    try:
        with zf.open(info) as src, filesystem.open_output_stream(staging) as out:
            while True:
                chunk = src.read(1 << 20)
                if not chunk:
                    break
                out.write(chunk)
    except Exception:
        filesystem.delete_file(staging)
        raise
    filesystem.move(staging, target)


def _expand_one(path: str, opener, filesystem, root: str, shown_root: str) -> list[tuple]:
    """Manifest rows of one archive; ``opener`` returns a file-like object of its bytes."""
    snap = _snapshot_of(path)
    rows = []
    try:
        with opener() as source:
            zf = zipfile.ZipFile(source)
            members = [i for i in zf.infolist() if not i.is_dir()]
            for info in members:
                name = info.filename
                if is_unsafe_member(name):
                    rows.append((path, name, None, None, False, "unsafe member path"))
                    continue
                rel = f"{snap}/{name}" if snap else name
                try:
                    _write_member(filesystem, zf, info, f"{root}/{rel}")
                except Exception as exc:
                    rows.append((path, name, None, None, False, f"member not written: {exc}"))
                    continue
                rows.append((path, name, f"{shown_root}/{rel}", int(info.file_size), True, None))
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError, EOFError) as exc:
        return [(path, None, None, None, False, f"archive does not open: {exc}")]
    return rows


def _manifest_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["archive", "member", "dest", "bytes", "ok", "error"]).astype(
        {"bytes": "Int64", "ok": "bool"}
    )


def _expand(batches: Iterator[pd.DataFrame], dest: str) -> Iterator[pd.DataFrame]:
    filesystem, root = _filesystem(dest)
    root, shown_root = root.rstrip("/"), dest.rstrip("/")
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            data = bytes(content)
            rows += _expand_one(path, lambda: io.BytesIO(data), filesystem, root, shown_root)
        yield _manifest_frame(rows)


def _expand_paths(batches: Iterator[pd.DataFrame], dest: str) -> Iterator[pd.DataFrame]:
    from urllib.parse import unquote

    filesystem, root = _filesystem(dest)
    root, shown_root = root.rstrip("/"), dest.rstrip("/")
    for batch in batches:
        rows = []
        for path in batch["path"]:
            source_fs, source = _filesystem(unquote(path))
            rows += _expand_one(path, lambda: source_fs.open_input_file(source), filesystem, root, shown_root)
        yield _manifest_frame(rows)


def land_archives(archives: DataFrame, dest: str, partitions: int | None = None) -> DataFrame:
    """Expand every archive into ``dest/<snapshot id>/<member path>``; return the manifest.

    One manifest row per member (``ok`` true when written, false with an
    error when its path is absolute or climbs out with ``..``) and one row
    with a null member per archive that does not open. Identical copies at
    different paths each get their rows and write the same files. The
    archive file itself is never copied. ``partitions`` spreads archives
    over that many tasks (default: the cluster's default parallelism), since
    each archive is expanded by exactly one task.
    """
    n = partitions or archives.sparkSession.sparkContext.defaultParallelism
    spread = archives.select("path", "content").repartition(n, "path")
    return spread.mapInPandas(lambda it: _expand(it, dest), MANIFEST_SCHEMA)


def land_archive_files(archive_paths: DataFrame, dest: str, partitions: int | None = None) -> DataFrame:
    """Like :func:`land_archives`, but each task opens its archives by ``path`` itself.

    The input needs only a ``path`` column (for example Spark's
    ``binaryFile`` listing with ``content`` pruned away), so archive bytes
    never travel through Spark rows: no size limit on a single archive and
    only paths are shuffled when archives are spread over tasks. Members
    are read from the archive's central directory one at a time.
    """
    n = partitions or archive_paths.sparkSession.sparkContext.defaultParallelism
    spread = archive_paths.select("path").repartition(n, "path")
    return spread.mapInPandas(lambda it: _expand_paths(it, dest), MANIFEST_SCHEMA)


def _check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                zf = _open_zip(bytes(content))
                names = [i.filename for i in zf.infolist()]
            except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError, EOFError):
                rows.append((path, False, False, 0))
                continue
            unsafe = sum(1 for n in names if is_unsafe_member(n))
            rows.append((path, True, PANEL_MEMBER in names, unsafe))
        yield pd.DataFrame(rows, columns=["path", "opens", "has_panel", "unsafe_members"]).astype(
            {"unsafe_members": "int32"}
        )


def archive_validity(archives: DataFrame) -> DataFrame:
    """Per archive path: whether it opens, holds the panel member, and how many members are unsafe."""
    return archives.select("path", "content").mapInPandas(_check, VALIDITY_SCHEMA)


def _read_panels(batches: Iterator[pd.DataFrame], years: Sequence[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for snapshot, content in zip(batch["snapshot_id"], batch["content"]):
            with _open_zip(bytes(content)) as zf, zf.open(PANEL_MEMBER) as member:
                lines = csv.reader(io.TextIOWrapper(member, "utf-8-sig", errors="replace", newline=""))
                header = next(lines, [])
                places = [*range(len(PANEL_KEYS)), *(header.index(y) if y in header else len(header) for y in years)]
                for rows in batched(filter(None, lines), PANEL_BATCH):
                    padded = (row[: len(header)] + [""] * (len(header) + len(PANEL_KEYS) - len(row)) for row in rows)
                    cells = [(snapshot, *(row[p] or None for p in places)) for row in padded]
                    yield pd.DataFrame(cells, columns=["snapshot_id", *PANEL_KEYS, *years], dtype=object)


def panel_cells(archives: DataFrame, years: Sequence[str]) -> DataFrame:
    """Text cells of the panel file in each archive (snapshot_id, content): keys, then ``years``.

    Empty fields, and years that a file lacks, are null. A file is read in
    parts, so its size does not matter to a task's memory.
    """
    schema = ", ".join(f"`{c}` string" for c in ("snapshot_id", *PANEL_KEYS, *years))
    return archives.select("snapshot_id", "content").mapInPandas(lambda it: _read_panels(it, years), schema)
