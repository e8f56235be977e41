"""Ingest jobs: scans of the raw tables, the tap and mobility snapshots, and the whole
ingest run. Each job takes the session and the folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridership.operators import batches, geography, quality
from ridership.plans.study import Study


def scan_tap_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract row of every file, resends and repeats included, typed, with batch and
    parsed day."""
    return Study(spark, folder).extracts


def scan_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup with its declared schema, every row kept."""
    return Study(spark, folder).lookup


def scan_mobility_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Both yearly mobility reports stacked by name, typed, with the parsed day."""
    return Study(spark, folder).mobility_reports


def latest_file_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch: the winning file and the rows it keeps and replaces."""
    return batches.latest_file_per_batch(Study(spark, folder).extracts)


def resend_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Per re-delivered batch, the groups whose rows or taps the winning file changes
    against each file it replaces."""
    study = Study(spark, folder)
    return batches.resend_corrections(study.extracts, study.settings)


def unparsed_tap_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: extract rows whose travel day does not parse are written to the
    ``tap_quarantine`` table; returns the failing texts with their row and file counts."""
    study = Study(spark, folder)
    failing = study.store(quality.unparsed_dates(study.extracts), "tap_quarantine")
    return quality.unparsed_date_summary(failing)


def tap_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests the extracts: latest file per batch, parsed day, each zone's area; stores
    the snapshot partitioned by month (a rerun replaces it as a whole) and returns it."""
    return Study(spark, folder).write_tap_snapshot().drop("month")


def snapshot_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tap snapshot read back, with its ``month`` partition column."""
    stored = Study(spark, folder).write_tap_snapshot()
    return stored.select(
        "source_file", "batch", "day", "month", "zone", "area", "mode", "direction", "time_band", "taps"
    )


def mobility_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Prepares the study region's mobility index, stores it and returns the stored copy."""
    return Study(spark, folder).write_mobility_snapshot()


def ingest_run(spark: SparkSession, folder: str, study: Study | None = None) -> DataFrame:
    """The whole ingest: tap and mobility snapshots stored, then the zone coverage check
    (stored as ``area_coverage``), computed from the stored snapshots."""
    study = study or Study(spark, folder)
    study.write_tap_snapshot()
    study.write_mobility_snapshot()
    coverage = geography.area_coverage(geography.observed_zones(study.mobility, study.lookup, study.taps))
    return study.store(coverage, "area_coverage")
