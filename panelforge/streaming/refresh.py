"""Rebuild the zones when a newer snapshot lands in the raw zone.

The raw zone holds one folder per snapshot id, ``<raw>/<snapshot id>/IndicatorsData.csv``.
A file stream over the raw zone sees each newly landed panel file once (its
checkpoint is the only state). For every micro-batch, the greatest snapshot
id among the new files is compared with the snapshot the zones were last
built from, which the refined zone stores with its rows; only a
greater id triggers a rebuild. Replays and late arrivals of older snapshots
therefore change nothing, and a rebuild always uses the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.plans import zones
from panelforge.plans.presets import DEFAULT_SPEC, StudySpec
from panelforge.sources.archives import BINARY_FILE_SCHEMA, PANEL_MEMBER, snapshot_id
from panelforge.sources.zones import read_zone, zone_status

_SNAPSHOT_IN_RAW = r"/([^/]+)/" + PANEL_MEMBER.replace(".", r"\.") + "$"


def built_snapshot(spark: SparkSession, refined_path: str) -> str | None:
    """The snapshot id the zones were last built from, or None before the first build.

    A record that exists but can't be read is an error: an older snapshot
    must not replace a newer one because storage failed for a moment.
    """
    if zone_status(spark, refined_path, zones.SNAPSHOT) == "missing":
        return None
    row = read_zone(spark, refined_path, table=zones.SNAPSHOT).first()
    return row["snapshot_id"] if row else None


def failed_snapshots(manifest: DataFrame) -> DataFrame:
    """Snapshot ids with at least one failed manifest row (an archive that did not open or an unsafe member)."""
    return manifest.where(~F.col("ok")).select(snapshot_id(F.col("archive")).alias("s")).where(F.col("s").isNotNull()).distinct()


def refresh_zones(
    spark: SparkSession,
    raw_root: str,
    trusted_path: str,
    refined_path: str,
    checkpoint_dir: str,
    spec: StudySpec = DEFAULT_SPEC,
    manifest_path: str | None = None,
) -> list[str]:
    """Consume newly landed panel files and rebuild from the newest snapshot when it is new.

    With ``manifest_path``, snapshots that have a failed manifest row are
    never used. Returns the snapshot ids rebuilt in this run (empty when
    nothing newer arrived). Runs with ``availableNow`` and stops when
    caught up.
    """
    rebuilt: list[str] = []

    def on_batch(batch: DataFrame, epoch: int) -> None:
        ids = batch.select(F.regexp_extract("path", _SNAPSHOT_IN_RAW, 1).alias("s")).where(F.col("s") != "")
        if manifest_path:
            ids = ids.join(failed_snapshots(read_zone(spark, manifest_path)), "s", "left_anti")
        newest = ids.agg(F.max("s")).first()[0]
        current = built_snapshot(spark, refined_path)
        if newest is None or (current is not None and newest <= current):
            return
        csv_path = f"{raw_root.rstrip('/')}/{newest}/{PANEL_MEMBER}"
        zones.build_zones(spark, csv_path, trusted_path, refined_path, spec, newest)
        rebuilt.append(newest)

    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", PANEL_MEMBER)
        .option("recursiveFileLookup", "true")
        .load(raw_root)
        .select("path")
    )
    query = files.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    return rebuilt
