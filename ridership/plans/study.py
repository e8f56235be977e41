"""One run of the study over a folder of raw tables.

:class:`Study` composes the operators in dependency order and builds each table once per
run. The tap rows are read once into the daily area roll-up, which is stored and read back
(cutting the lineage), so the matching, outage and total jobs all start from that small
table rather than rescanning the taps.

The raw folder holds three Parquet tables: ``tap_counts`` (extract rows with their
``source_file``), ``zone_lookup`` and ``mobility_reports``. Stored tables go to
``<shared folder>/ridership/<key of the raw folder>/<name>``, so a study never reads the
snapshots of another folder (see :mod:`ridership.sources.snapshots`).
"""

from __future__ import annotations

import hashlib
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions.dates import month_start
from ridership.operators import batches, comparison, geography, matching, mobility as mob, rollups, series
from ridership.settings import DEFAULT_SETTINGS, StudySettings
from ridership.sources import files, snapshots
from ridership.sources.mobility import read_mobility_table, scan_mobility_reports
from ridership.sources.taps import read_tap_table, scan_tap_extracts
from ridership.sources.zones import read_zone_table, scan_zone_lookup

log = logging.getLogger(__name__)

TAPS_TABLE = "tap_counts"
ZONES_TABLE = "zone_lookup"
MOBILITY_TABLE = "mobility_reports"

TAP_SNAPSHOT = "tap_snapshot"
MOBILITY_SNAPSHOT = "mobility_snapshot"

# To be raised when the roll-up's columns or rules change, so stored copies are rebuilt.
ROLLUP_FORMAT = 1


class Study:
    """Tables of one study run, each built on first use."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: StudySettings = DEFAULT_SETTINGS,
        store_root: str | None = None,
        from_snapshots: bool = False,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.settings = settings
        self.store_root = store_root
        self.from_snapshots = from_snapshots
        self._raw: dict[str, DataFrame] = {}
        self._taps: DataFrame | None = None
        self._taps_stored = False
        self._mobility: DataFrame | None = None
        self.null_day_rows: int | None = None

    @classmethod
    def from_raw(
        cls,
        taps: DataFrame,
        zones: DataFrame,
        mobility: DataFrame,
        settings: StudySettings = DEFAULT_SETTINGS,
        store_root: str | None = None,
    ) -> "Study":
        """A study over raw tables already read, for example from CSV folders with
        :func:`ridership.sources.read_tap_csv_folder`, :func:`read_zone_csv` and
        :func:`read_mobility_csv`."""
        study = cls(taps.sparkSession, "", settings, store_root)
        study._raw = {TAPS_TABLE: taps, ZONES_TABLE: zones, MOBILITY_TABLE: mobility}
        return study

    # -- storage ---------------------------------------------------------------------

    def path(self, name: str) -> str:
        key = hashlib.sha256(self.folder.encode()).hexdigest()[:12]
        return snapshots.table_path(self.spark, f"{key}/{name}", self.store_root)

    def store(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        return snapshots.store(df, self.path(name), partition_by)

    def read_stored(self, name: str) -> DataFrame:
        return snapshots.read_table(self.spark, self.path(name))

    # -- raw inputs ------------------------------------------------------------------

    def raw(self, table: str) -> DataFrame:
        if table in self._raw:
            return self._raw[table]
        path = f"{self.folder}/{table}.parquet"
        reader = {TAPS_TABLE: read_tap_table, ZONES_TABLE: read_zone_table, MOBILITY_TABLE: read_mobility_table}[table]
        return reader(self.spark, path)

    @cached_property
    def extracts(self) -> DataFrame:
        """Every extract row with declared types and the parsed day."""
        return scan_tap_extracts(self.raw(TAPS_TABLE))

    @cached_property
    def lookup(self) -> DataFrame:
        return scan_zone_lookup(self.raw(ZONES_TABLE))

    @cached_property
    def mobility_reports(self) -> DataFrame:
        return scan_mobility_reports(self.raw(MOBILITY_TABLE))

    # -- snapshots -------------------------------------------------------------------

    def build_tap_snapshot(self) -> DataFrame:
        """Latest file of each batch, with each zone's area; not stored."""
        kept = batches.keep_latest_files(self.extracts, self.settings)
        return geography.enrich_with_area(kept, self.lookup, self.settings)

    def write_tap_snapshot(self) -> DataFrame:
        """Stores the tap snapshot partitioned by month of day (rows with no day go to the
        null month) and returns the stored copy, with ``month``. Reports the kept rows
        without a day, counted from the null-month partition alone."""
        df = self.build_tap_snapshot().withColumn("month", month_start("day"))
        path = self.path(TAP_SNAPSHOT)
        version = snapshots.write_table(df, path, ("month",))
        stored = snapshots.read_table(self.spark, path, df.schema, version).select(df.columns)
        null_days = stored.where(F.col("month").isNull()).count()
        log.warning("tap snapshot stored at %s; kept rows without a day: %d", path, null_days)
        report = self.spark.createDataFrame(
            [(version, null_days)], "snapshot_version string, rows_without_day bigint"
        )
        self.store(report, "tap_snapshot_report")
        self.null_day_rows = null_days
        self._taps, self._taps_stored = stored.drop("month"), True
        return stored

    @property
    def taps(self) -> DataFrame:
        """The tap snapshot: the stored copy once written (or when running from snapshots),
        else built lazily from the raw tables."""
        if self._taps is None:
            if self.from_snapshots:
                self._taps, self._taps_stored = self.read_stored(TAP_SNAPSHOT).drop("month"), True
            else:
                self._taps = self.build_tap_snapshot()
        return self._taps

    def write_mobility_snapshot(self) -> DataFrame:
        """Stores the prepared mobility index and returns the stored copy."""
        self._mobility = self.store(mob.prepare_mobility(self.raw(MOBILITY_TABLE), self.settings), MOBILITY_SNAPSHOT)
        return self._mobility

    @property
    def mobility(self) -> DataFrame:
        """The prepared mobility index of the study region."""
        if self._mobility is None:
            if self.from_snapshots:
                self._mobility = self.read_stored(MOBILITY_SNAPSHOT)
            else:
                self._mobility = mob.prepare_mobility(self.raw(MOBILITY_TABLE), self.settings)
        return self._mobility

    # -- roll-ups and matching -------------------------------------------------------

    @cached_property
    def rollup(self) -> DataFrame:
        """Daily area roll-up of the taps, stored for reuse by the matching jobs. From the
        stored snapshot when there is one; otherwise straight from the kept extract rows,
        aggregating before the day is parsed and the area attached. The latter is built once
        for the same input files and settings: later studies read the stored copy."""
        if self.from_snapshots or self._taps_stored:
            return self.store(rollups.daily_area_rollup(self.taps), "daily_area_rollup")
        name = "daily_area_rollup"
        if not self._raw:
            name += f"/{self._inputs_key(TAPS_TABLE, ZONES_TABLE)}"
            if snapshots.latest_version(self.spark, self.path(name)):
                return self.read_stored(name)
        kept = batches.keep_latest_files(self.extracts, self.settings)
        return self.store(rollups.daily_area_rollup_from_extracts(kept, self.lookup, self.settings), name)

    def _inputs_key(self, *tables: str) -> str:
        """Changes with the settings and with any file of the tables."""
        found = [files.fingerprint(self.spark, f"{self.folder}/{table}.parquet") for table in tables]
        return hashlib.sha256(repr((ROLLUP_FORMAT, self.settings, found)).encode()).hexdigest()[:16]

    @cached_property
    def daily_area_totals(self) -> DataFrame:
        return rollups.daily_area_totals(self.rollup)

    @cached_property
    def outages(self) -> DataFrame:
        return matching.outage_days(self.rollup, self.settings)

    @cached_property
    def current(self) -> DataFrame:
        return matching.current_period(self.daily_area_totals, self.outages, self.settings)

    @cached_property
    def baseline(self) -> DataFrame:
        return matching.baseline_period(self.daily_area_totals, self.outages, self.settings)

    @cached_property
    def matched(self) -> DataFrame:
        return matching.matched_change(self.baseline, self.current)

    @cached_property
    def combined(self) -> DataFrame:
        return matching.combined_mode_change(self.matched, self.settings)

    # -- comparison ------------------------------------------------------------------

    @cached_property
    def entry_series(self) -> DataFrame:
        return comparison.entry_series(self.matched, self.combined, self.mobility, self.settings)

    @cached_property
    def compare(self) -> DataFrame:
        return comparison.compare_sources(self.entry_series, self.mobility, self.settings)

    def compare_with_outages(self, outages: DataFrame) -> DataFrame:
        """The comparison table rebuilt with another list of outage days removed from both
        periods, from the same stored roll-up and mobility index."""
        s = self.settings
        current = matching.current_period(self.daily_area_totals, outages, s)
        baseline = matching.baseline_period(self.daily_area_totals, outages, s)
        matched = matching.matched_change(baseline, current)
        combined = matching.combined_mode_change(matched, s)
        entry = comparison.entry_series(matched, combined, self.mobility, s)
        return comparison.compare_sources(entry, self.mobility, s)

    def distances(self, excluded_days=None) -> DataFrame:
        return comparison.distance_by_area(self.compare, excluded_days, self.settings)

    def distances_by_weekday(self, excluded_days=None) -> DataFrame:
        return comparison.distance_by_weekday(self.compare, excluded_days, self.settings)

    def top_days(self, n: int | None = None) -> DataFrame:
        return comparison.top_change_days_per_area(self.entry_series, n, self.settings)

    def extremes(self, n: int | None = None) -> DataFrame:
        return comparison.extreme_days(self.top_days(n))

    # -- series ----------------------------------------------------------------------

    def series_days(self, name: str = "Bus") -> DataFrame:
        return series.series_days(self.compare, name)

    def ranked(self, name: str = "Bus") -> DataFrame:
        return series.transfer_rank(self.series_days(name))

    # -- quality ---------------------------------------------------------------------

    @cached_property
    def observed(self) -> DataFrame:
        return geography.observed_zones(self.mobility, self.lookup, self.taps)

    @cached_property
    def network(self) -> DataFrame:
        return rollups.daily_network_totals(self.rollup)
