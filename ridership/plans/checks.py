"""Data-quality jobs: coverage, totals under the strict null rule, calendar gaps, value
lists, extents and column profiles, each from the folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridership.operators import arrivals, batches, faults, geography, names, quality, rollups
from ridership.plans.study import MOBILITY_TABLE, ZONES_TABLE, Study
from ridership.sources.mobility import MEASURES


def area_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per mobility area: lookup zones, zones seen in the taps, and the share in percent."""
    return geography.area_coverage(Study(spark, folder).observed)


def observed_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone of each mobility area, flagged when the taps contain it."""
    return Study(spark, folder).observed


def zones_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows, distinct zones and distinct codes per local-authority name."""
    return geography.zones_per_area(Study(spark, folder).raw(ZONES_TABLE))


def clean_area_names(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw place name of the study region cleans, and whether the lookup knows it."""
    study = Study(spark, folder)
    return geography.area_name_report(study.raw(MOBILITY_TABLE), study.lookup, study.settings)


def count_distinct_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct zone codes in the taps, zones without an area, and rows without a zone."""
    return quality.count_distinct_zones(Study(spark, folder).taps)


def zone_row_shares(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty zones holding the most kept tap rows, with their share of all rows and
    whether the lookup knows them: the interchange zones that the hot-zone split is for.
    The per-zone counts are stored, so the taps are read once."""
    study = Study(spark, folder)
    kept = batches.keep_latest_files(study.extracts, study.settings)
    per_zone = study.store(quality.rows_per_zone(kept), "rows_per_zone")
    return quality.zone_row_shares(per_zone, study.lookup)


def tap_value_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of mode, direction and time band with their row counts."""
    return quality.tap_value_lists(Study(spark, folder).taps)


def mode_direction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Grand totals per mode and direction, unknown when any count is missing."""
    return rollups.mode_direction_totals(Study(spark, folder).rollup)


def daily_network_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily network totals per mode and direction, unknown when any count is missing."""
    return Study(spark, folder).network


def presence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per mode and day: whether entry and exit rows exist, as 0/1."""
    study = Study(spark, folder)
    return rollups.presence_matrix(study.rollup, study.settings)


def complete_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Daily network totals over the full calendar; days without rows show as absent."""
    study = Study(spark, folder)
    return quality.complete_calendar(study.network, study.settings)


def zero_count_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a mode and direction counted exactly zero taps network-wide."""
    return quality.zero_count_days(Study(spark, folder).network)


def date_extent(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day of the tap and mobility snapshots, with rows lacking a day."""
    study = Study(spark, folder)
    return quality.date_extent(study.taps, study.mobility)


def profile_tap_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the tap snapshot; taps and day get the numeric summary."""
    return quality.column_profile(Study(spark, folder).taps, ("taps", "day"))


def profile_mobility_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the prepared mobility index; day and the measures get the
    numeric summary."""
    return quality.column_profile(Study(spark, folder).mobility, ("day",) + MEASURES)


def silent_zones(spark: SparkSession, folder: str, least_days: int = 7) -> DataFrame:
    """Stretches of at least ``least_days`` days in which a zone stops reporting a mode while
    the network still does."""
    study = Study(spark, folder)
    kept = batches.keep_latest_files(study.extracts, study.settings)
    seen = study.store(quality.zone_days(kept), "zone_days")
    return quality.silent_zones(seen, least_days, study.settings)


def quality_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole data-quality job: how many tap rows, days, zones and areas have a fault that
    would distort the scores. The check table is stored."""
    study = Study(spark, folder)
    kept = batches.keep_latest_files(study.extracts, study.settings)
    tagged = study.store(faults.tag_tap_rows(kept, study.lookup, study.settings), "tagged_tap_rows")
    checks = faults.quality_checks(tagged, study.lookup, study.mobility, study.settings)
    return study.store(checks, "quality_checks")


def arrival_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each day's tap total is likely to be, and what it will come to."""
    study = Study(spark, folder)
    kept = batches.keep_latest_files(study.extracts, study.settings)
    return arrivals.arrival_completeness(study.store(arrivals.arrivals(kept), "arrivals"))


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekly file, the other batch's file that shares most of its rows: taps that would be
    counted twice."""
    study = Study(spark, folder)
    return arrivals.repeated_deliveries(batches.keep_latest_files(study.extracts, study.settings))


def area_name_links(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup authority that each place name of the mobility reports most likely means."""
    study = Study(spark, folder)
    places = names.distinct_names(study.raw(MOBILITY_TABLE), "sub_region_2")
    return names.link_names(places, names.distinct_names(study.raw(ZONES_TABLE), "lad19nm"))
