"""Jobs over landed release archives: landing, its summary, snapshot choice, the periodic run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from panelforge.plans import zones
from panelforge.plans.presets import DEFAULT_SPEC, StudySpec
from panelforge.plans.workspace import Workspace
from panelforge.sources.archives import PANEL_MEMBER, archive_validity, land_archives, snapshot_id
from panelforge.sources.tables import TableSet
from panelforge.sources.zones import read_zone, write_zone


def ingest_summary(manifest: DataFrame) -> DataFrame:
    """One row: landed and failed manifest rows, and whether the landing succeeded."""
    return manifest.agg(
        F.count_if(F.col("ok")).alias("landed"), F.count_if(~F.col("ok")).alias("failed")
    ).select("landed", "failed", (F.col("failed") == 0).alias("succeeded"))


def land_to_zone(spark: SparkSession, archives: DataFrame, raw_root: str, manifest_path: str) -> DataFrame:
    """Land every archive under ``raw_root``, write the manifest once, and return it as stored.

    Materializing the manifest means later summaries read it instead of
    expanding the archives again.
    """
    return write_zone(land_archives(archives, raw_root), manifest_path)


def newest_valid_snapshot(archives: DataFrame) -> DataFrame:
    """The usable snapshot with the greatest id: snapshot_id, archive (smallest valid path), arrived.

    Valid: the content opens as a ZIP, holds the panel member and has no
    unsafe member. Arrival order does not matter. A top-1 over the valid
    archives, which Spark plans as a distributed take-ordered.
    """
    checks = archive_validity(archives)
    meta = archives.select("path", "modificationTime")
    valid = checks.where(F.col("opens") & F.col("has_panel") & (F.col("unsafe_members") == 0)).join(meta, "path")
    ranked = valid.select(
        snapshot_id(F.col("path")).alias("snapshot_id"), F.col("path").alias("archive"), F.col("modificationTime").alias("arrived")
    ).where(F.col("snapshot_id").isNotNull())
    return ranked.orderBy(F.col("snapshot_id").desc(), F.col("archive").asc()).limit(1)


def ingest_and_rebuild(
    spark: SparkSession,
    archives: DataFrame,
    raw_root: str,
    manifest_path: str,
    trusted_path: str,
    refined_path: str,
    spec: StudySpec = DEFAULT_SPEC,
) -> DataFrame:
    """The periodic run: land everything, then rebuild the zones only if nothing failed.

    Stage 2 rebuilds trusted and refined from the panel CSV of the newest
    valid snapshot; when any manifest row failed, both zones are left
    exactly as they were. Returns one row: landed, failed, rebuilt.
    """
    manifest = land_to_zone(spark, archives, raw_root, manifest_path)
    summary = ingest_summary(manifest).first()
    landed, failed = int(summary["landed"]), int(summary["failed"])
    rebuilt = False
    if failed == 0:
        # Nothing failed, so the manifest tells which snapshots are valid without opening archives again.
        panels = manifest.where(F.col("member") == PANEL_MEMBER)
        newest = panels.agg(F.max(snapshot_id(F.col("archive")))).first()[0]
        if newest is not None:
            csv_path = f"{raw_root.rstrip('/')}/{newest}/{PANEL_MEMBER}"
            zones.build_zones(spark, csv_path, trusted_path, refined_path, spec, newest)
            rebuilt = True
    schema = StructType(
        [StructField("landed", LongType(), False), StructField("failed", LongType(), False), StructField("rebuilt", BooleanType(), False)]
    )
    return spark.createDataFrame([(landed, failed, rebuilt)], schema)


# --- jobs over the input-table folder ----------------------------------------


def land_release_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand every landed release archive into the raw zone; return the manifest."""
    ws = Workspace.for_tables(spark, tables_dir)
    return land_to_zone(spark, TableSet(spark, tables_dir).release_archives(), ws.raw, ws.manifest)


def ingest_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed and failed counts of the archive landing, and whether it succeeded."""
    return ingest_summary(land_release_archives(spark, tables_dir))


def latest_valid_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest release snapshot that opens, holds the panel file and has no unsafe member."""
    return newest_valid_snapshot(TableSet(spark, tables_dir).release_archives())


def refresh_zones_on_new_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all archives, then let the refresh stream rebuild the zones from the newest clean snapshot.

    Each call uses a fresh raw zone and stream checkpoint under the
    workspace, so it shows what one refresh over the whole landing does;
    returns the refined table it built (empty when no snapshot is usable).
    """
    from panelforge.streaming.refresh import refresh_zones

    ws = Workspace.for_tables(spark, tables_dir)
    run = ws.path("refresh", uuid.uuid4().hex)
    manifest = land_to_zone(spark, TableSet(spark, tables_dir).release_archives(), f"{run}/raw", f"{run}/manifest")
    rebuilt = refresh_zones(
        spark, f"{run}/raw", f"{run}/trusted", f"{run}/refined", f"{run}/checkpoint", DEFAULT_SPEC, f"{run}/manifest"
    )
    if not rebuilt:
        return manifest.sparkSession.createDataFrame([], "Country string")
    return read_zone(spark, f"{run}/refined")


def scheduled_ingest_and_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all archives, then rebuild trusted and refined from the newest snapshot if none failed."""
    ws = Workspace.for_tables(spark, tables_dir)
    return ingest_and_rebuild(
        spark,
        TableSet(spark, tables_dir).release_archives(),
        ws.path("scheduled", "raw"),
        ws.path("scheduled", "manifest"),
        ws.path("scheduled", "trusted"),
        ws.path("scheduled", "refined"),
    )
