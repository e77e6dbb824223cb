"""Hourly request volume of the lookup service, computed as a stream.

Request-log files arrive in a folder; rows may arrive up to two hours after
their ``received_at``. The stream

* sets a two-hour watermark on ``received_at``,
* drops retries (rows that repeat a ``request_id``) within the watermark,
* counts requests per hour window and route,
* emits each window once, in append mode, when the watermark passes its end.

State is bounded by the watermark: only windows and request ids younger than
two hours are kept. The file sink and the checkpoint together make the output
exactly-once across stops and restarts.

A row with a null ``route`` is a heartbeat: it moves event time forward (so
the last windows of a quiet or finished log are emitted) and is never
counted. Real requests always carry a route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("route", StringType()),
        StructField("column_param", StringType()),
        StructField("client_id", StringType()),
    ]
)

LATENESS = "2 hours"
WINDOW = "1 hour"


def hourly_request_volume(requests: DataFrame, lateness: str = LATENESS, window: str = WINDOW) -> DataFrame:
    """Streaming (or batch) count of distinct requests per ``window`` of received_at and route."""
    watermarked = requests.withWatermark("received_at", lateness)
    unique = watermarked.dropDuplicatesWithinWatermark(["request_id"]) if requests.isStreaming else watermarked.dropDuplicates(["request_id"])
    counted = (
        unique.where(F.col("route").isNotNull())
        .groupBy(F.window("received_at", window).alias("w"), "route")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return counted.select(F.col("w.start").alias("window_start"), "route", "requests")


def run_hourly_request_volume(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Process every request-log file now in ``source_dir`` and return all windows emitted so far.

    Runs with ``availableNow``: it consumes what has arrived, in file order,
    a few files per micro-batch, then stops. Rerunning after more files
    arrive continues from the checkpoint without counting anything twice.
    """
    stream = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    query = (
        hourly_request_volume(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(sink_dir)
    )
    query.awaitTermination()
    return spark.read.parquet(sink_dir)
