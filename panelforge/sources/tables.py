"""Named Parquet tables in one folder.

Every job takes the folder that holds its input tables (``panel.parquet``,
``economies.parquet`` and so on) and reads them through :class:`TableSet`,
so scans stay lazy and Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelforge.sources.panel import standardize_year_names


@dataclass(frozen=True)
class TableSet:
    """The input tables of one deployment, one Parquet dataset per name."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def panel(self) -> DataFrame:
        """The raw wide panel, year columns named by their bare year."""
        return standardize_year_names(self.table("panel"))

    def economies(self) -> DataFrame:
        return self.table("economies")

    def series(self) -> DataFrame:
        return self.table("series")

    def footnotes(self) -> DataFrame:
        return self.table("footnotes")

    def release_archives(self) -> DataFrame:
        return self.table("release_archives")

    def api_requests(self) -> DataFrame:
        return self.table("api_requests")
