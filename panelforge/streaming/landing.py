"""Continuous landing of release archives as they arrive.

The landing folder is read with Spark's ``binaryFile`` source as a stream:
the file source remembers in its checkpoint which files it has handed out,
and hands out new ones oldest first, a few per micro-batch. Only paths flow
through the stream: each task opens its archives itself and expands them
into the raw zone with the same rules as the batch landing
(:func:`panelforge.sources.archives.land_archive_files`), and its manifest
rows are appended to a Parquet sink whose commit log makes every file's rows
appear exactly once, whatever stops and restarts happen in between.

Expanding a file twice (a batch retried after a failure) rewrites the same
member files with the same bytes, so the raw zone stays consistent too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.sources.archives import BINARY_FILE_SCHEMA, MANIFEST_SCHEMA, land_archive_files


def archive_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of the path of every ``.zip`` below ``landing_dir``, oldest first (content is not read)."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(landing_dir)
        .select("path")
    )


def stream_land_archives(
    spark: SparkSession,
    landing_dir: str,
    dest: str,
    manifest_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Land every archive that has arrived in ``landing_dir`` and return the whole manifest so far.

    Runs with ``availableNow`` and stops when caught up; the next run picks
    up only files it has not landed yet.
    """
    manifest = land_archive_files(archive_stream(spark, landing_dir, files_per_trigger), dest, partitions=files_per_trigger)
    query = (
        manifest.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(manifest_dir)
    )
    query.awaitTermination()
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_dir)
