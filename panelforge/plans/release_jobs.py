"""Jobs over the history of releases: its upkeep, the current panel, and what each release changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.cells import parse_decimal
from panelforge.functions.names import col
from panelforge.operators.pairs import unique_rows_per_pair
from panelforge.plans.workspace import Workspace
from panelforge.sources.archives import PANEL_KEYS, archive_validity, panel_cells, snapshot_id
from panelforge.sources.tables import TableSet
from panelforge.sources.zones import zone_status

#: Years that the history keeps.
YEARS = [str(year) for year in range(2011, 2025)]
HISTORY_SCHEMA = ", ".join([f"{c} string" for c in ("snapshot_id", *PANEL_KEYS)] + [f"`{y}` double" for y in YEARS])
PAIR = ["country_name", "indicator_name"]


def append_releases(archives: DataFrame, history: str) -> DataFrame:
    """Add the panel rows of every usable snapshot that ``history`` lacks; return the whole history.

    A snapshot is read once, from its smallest usable path, so copies add
    nothing. Each snapshot is a partition of its own that appears whole when
    the write ends: archives may come in any order and in any number of runs,
    and a run that failed can be repeated.
    """
    spark = archives.sparkSession
    checks = archive_validity(archives).where("opens and has_panel and unsafe_members = 0")
    chosen = (
        checks.groupBy(snapshot_id(F.col("path")).alias("snapshot_id")).agg(F.min("path").alias("path")).where("snapshot_id is not null")
    )
    if zone_status(spark, history) != "missing":
        held = spark.read.schema(HISTORY_SCHEMA).parquet(history).select("snapshot_id").distinct()
        chosen = chosen.join(held, "snapshot_id", "left_anti")
    fresh = archives.select("path", "content").join(chosen, "path").dropDuplicates(["snapshot_id"])
    cells = panel_cells(fresh, YEARS)
    rows = cells.select("snapshot_id", *PANEL_KEYS, *(parse_decimal(col(y)).alias(y) for y in YEARS))
    rows.write.partitionBy("snapshot_id").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(history)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history).select("snapshot_id", *PANEL_KEYS, *map(col, YEARS))


def clear_rows(history: DataFrame) -> DataFrame:
    """One row per snapshot and pair of names; pairs with a null name or with differing rows are left out."""
    named = history.where("country_name is not null and indicator_name is not null")
    return unique_rows_per_pair(named, ("snapshot_id", *PAIR))


def newest_values(history: DataFrame) -> DataFrame:
    """The newest reported value of every area, indicator and year, with its snapshot and the number of releases."""
    values = clear_rows(history).unpivot(["snapshot_id", *PAIR], [col(y) for y in YEARS], "year", "value").where("value is not null")
    return (
        values.groupBy(*PAIR, F.col("year").cast("int").alias("year"))
        .agg(F.max(F.struct("snapshot_id", "value")).alias("newest"), F.count("*").alias("releases"))
        .select(*PAIR, "year", "newest.value", "newest.snapshot_id", "releases")
    )


def changed_values(history: DataFrame) -> DataFrame:
    """Every value that differs from the one in the previous release that holds the same area and indicator."""
    earlier = Window.partitionBy(*PAIR).orderBy("snapshot_id")
    before = F.lag(F.struct("snapshot_id", *map(col, YEARS))).over(earlier)
    cells = F.array(
        *(F.struct(F.lit(int(y)).alias("year"), F.col(f"before.`{y}`").alias("old_value"), col(y).alias("new_value")) for y in YEARS)
    )
    kind = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "withdrawn").otherwise("revised")
    return (
        clear_rows(history)
        .withColumn("before", before)
        .where("before is not null")
        .select("snapshot_id", F.col("before.snapshot_id").alias("previous_id"), *PAIR, F.inline(cells))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .withColumn("kind", kind)
    )


# --- jobs over the input-table folder ----------------------------------------


def append_release_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel rows of all usable releases, kept in one history table that reruns only add to."""
    return append_releases(TableSet(spark, tables_dir).release_archives(), Workspace.for_tables(spark, tables_dir).path("release_history"))


def consolidate_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current panel from all releases: the newest value of every area, indicator and year."""
    return newest_values(append_release_history(spark, tables_dir))


def release_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures that a release added, revised or withdrew compared with the one before it."""
    return changed_values(append_release_history(spark, tables_dir))
