"""Readers and writers: tap extracts, the zone lookup, mobility reports, stored tables and
the calendar spine."""

from ridership.sources.calendar import calendar_spine
from ridership.sources.csv import read_csv_files, read_csv_folder
from ridership.sources.mobility import (
    MEASURES,
    read_mobility_csv,
    read_mobility_table,
    scan_mobility_reports,
)
from ridership.sources.snapshots import read_table, shared_dir, store, table_path, write_table
from ridership.sources.taps import read_tap_csv_folder, read_tap_table, scan_tap_extracts
from ridership.sources.zones import read_zone_csv, read_zone_table, scan_zone_lookup

__all__ = [
    "MEASURES",
    "calendar_spine",
    "read_csv_files",
    "read_csv_folder",
    "read_mobility_csv",
    "read_mobility_table",
    "read_table",
    "read_tap_csv_folder",
    "read_tap_table",
    "read_zone_csv",
    "read_zone_table",
    "scan_mobility_reports",
    "scan_tap_extracts",
    "scan_zone_lookup",
    "shared_dir",
    "store",
    "table_path",
    "write_table",
]
