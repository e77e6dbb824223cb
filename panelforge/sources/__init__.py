"""Readers and writers: input tables, CSV panels, zones, JSON records, archives."""

from panelforge.sources.archives import archive_validity, land_archive_files, land_archives, snapshot_id
from panelforge.sources.panel import read_panel_csv, standardize_year_names
from panelforge.sources.records import to_json_records, write_json_lines
from panelforge.sources.tables import TableSet
from panelforge.sources.zones import ZoneError, read_zone, register_table, write_zone, zone_status

__all__ = [
    "TableSet",
    "ZoneError",
    "archive_validity",
    "land_archive_files",
    "land_archives",
    "read_panel_csv",
    "read_zone",
    "register_table",
    "snapshot_id",
    "standardize_year_names",
    "to_json_records",
    "write_json_lines",
    "write_zone",
    "zone_status",
]
