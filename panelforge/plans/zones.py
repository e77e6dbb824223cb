"""Raw -> trusted -> refined: the zone build.

* trusted: the two keys and the study window of years, parsed as doubles,
  for the rows of the study indicators. A projection and a filter, no shuffle.
* refined: one row per entity and one 32-bit average per study indicator,
  from one aggregation (see :func:`panelforge.operators.pivot.refine_averages`).
  Rows that cannot be placed (null entity, a pair with conflicting rows)
  are held back and written to a quarantine beside the refined zone.

Two Spark actions take the trusted data to refined: one to list the study
indicators present (skipped when the spec pins them) and the write itself;
the quarantine is a third write, published together with the refined rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.years import year_of
from panelforge.operators.filters import filter_indicators
from panelforge.operators.pairs import held_back_rows
from panelforge.operators.pivot import distinct_names, refine_averages
from panelforge.operators.window import select_periods
from panelforge.plans.presets import DEFAULT_SPEC, ENTITY, INDICATOR, MEASURE_PREFIX, REFINED_KEY, StudySpec
from panelforge.sources.panel import read_panel_csv
from panelforge.sources.zones import ROWS, write_tables, write_zone

#: Tables of the refined zone beside its rows.
QUARANTINE, SNAPSHOT = "quarantine", "snapshot"


def trusted_rows(panel: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Raw panel -> trusted rows: keys, study window as doubles, study indicators only."""
    window = select_periods(panel, spec.key_positions, spec.years, spec.skip_last)
    return filter_indicators(window, window.columns[1], spec.indicators)


def trusted_years(trusted: DataFrame) -> list[str]:
    """The year columns of a trusted frame, in schema order."""
    return [c for c in trusted.columns if year_of(c) is not None]


def refined_names(trusted: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> list[str]:
    """Indicators that get a refined column: pinned by the spec, else those present."""
    if spec.names is not None:
        return list(spec.names)
    present = filter_indicators(trusted, INDICATOR, spec.indicators)
    return distinct_names(present, INDICATOR)


def refine(trusted: DataFrame, spec: StudySpec = DEFAULT_SPEC, names: list[str] | None = None) -> DataFrame:
    """Trusted rows -> refined table (``Country`` plus one ``Avg <indicator>`` per name)."""
    names = names if names is not None else refined_names(trusted, spec)
    return refine_averages(
        trusted,
        names,
        trusted_years(trusted),
        key=ENTITY,
        indicator=INDICATOR,
        key_alias=REFINED_KEY,
        prefix=MEASURE_PREFIX,
        fill=spec.fill,
        include_last=spec.include_last,
    )


def quarantine(trusted: DataFrame) -> DataFrame:
    """Trusted rows the refine step holds back, one per distinct row, with reason and copies."""
    return held_back_rows(trusted, (ENTITY, INDICATOR))


def clean_to_trusted(spark: SparkSession, panel: DataFrame, trusted_path: str, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Write the trusted zone from a raw panel, replacing it whole; return it as stored.

    The window is validated while planning, so a panel whose window columns
    are not consecutive years fails before anything is written.
    """
    return write_zone(trusted_rows(panel, spec), trusted_path)


def refine_to_zone(trusted: DataFrame, refined_path: str, spec: StudySpec = DEFAULT_SPEC, snapshot: str | None = None) -> dict[str, DataFrame]:
    """Write the refined zone from trusted rows: its rows and their quarantine, which readers see change together.

    ``snapshot`` names the release that the rows come from and is stored with
    them. Returns the zone's tables as stored.
    """
    tables = {ROWS: refine(trusted, spec), QUARANTINE: quarantine(trusted)}
    if snapshot is not None:
        tables[SNAPSHOT] = trusted.sparkSession.range(1).select(F.lit(snapshot).alias("snapshot_id"))
    return write_tables(tables, refined_path)


def build_zones(
    spark: SparkSession,
    raw: str | DataFrame,
    trusted_path: str,
    refined_path: str,
    spec: StudySpec = DEFAULT_SPEC,
    snapshot: str | None = None,
) -> dict[str, DataFrame]:
    """Raw panel (a CSV path or a frame) -> trusted zone -> refined zone with its quarantine.

    Stops at the first failed stage: if the trusted zone cannot be written,
    every zone stays as it was; if the refined zone cannot, it and its
    quarantine keep their old content beside the new trusted zone. Returns
    what this run stored: ``trusted``, ``refined`` and ``quarantine``.
    """
    panel = read_panel_csv(spark, raw) if isinstance(raw, str) else raw
    trusted = clean_to_trusted(spark, panel, trusted_path, spec)
    refined = refine_to_zone(trusted, refined_path, spec, snapshot)
    return {"trusted": trusted, "refined": refined[ROWS], "quarantine": refined[QUARANTINE]}


def zone_sizes(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and columns of stored tables, one row per table: zone, row_count, column_count."""
    sizes = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(zone).alias("zone"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for zone, df in stored.items()
    ]
    return reduce(DataFrame.unionAll, sizes)
