"""Scoring jobs: matching, comparison with the mobility index, distance scores and extreme
days, each from the folder of raw tables; and the whole scoring run from the stored
snapshots, which writes the three score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridership.operators import batches, comparison, estimates, geography, kinds, matching, release, rollups
from ridership.plans.study import Study
from ridership.sources.mobility import MEASURES


def daily_area_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total taps per day, area, mode and direction (stored for the matching jobs)."""
    return Study(spark, folder).daily_area_totals


def outage_days(spark: SparkSession, folder: str) -> DataFrame:
    """Current-period days on which Bus or Rail has rows but no exit row anywhere."""
    return Study(spark, folder).outages


def current_period(spark: SparkSession, folder: str) -> DataFrame:
    """Daily area totals of the current period, less bus outage days, with match keys."""
    return Study(spark, folder).current


def baseline_period(spark: SparkSession, folder: str) -> DataFrame:
    """Daily area totals of the baseline windows, one row per cycle served."""
    return Study(spark, folder).baseline


def align_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline and current rows aligned on the match keys, unpaired rows kept."""
    study = Study(spark, folder)
    return matching.align_periods(study.baseline, study.current)


def matched_change(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage change of each current day against its matched baseline day."""
    return Study(spark, folder).matched


def network_change(spark: SparkSession, folder: str) -> DataFrame:
    """Network-wide percentage change per mode and direction of each current day against
    its matched baseline day, all areas pooled."""
    study = Study(spark, folder)
    return matching.network_change(study.daily_area_totals, study.outages, study.settings)


def band_change(spark: SparkSession, folder: str) -> DataFrame:
    """Network-wide change per time band, mode and direction of each current day against
    its matched baseline day: which parts of the day lost most riders. The band totals
    (one row per day, band, mode and direction) are stored, and the outage days are taken
    from them, so the taps are read once."""
    study = Study(spark, folder)
    kept = batches.keep_latest_files(study.extracts, study.settings)
    totals = study.store(rollups.daily_band_totals(kept), "daily_band_totals")
    outages = matching.outage_days(totals, study.settings)
    return matching.band_change(totals, outages, study.settings)


def combined_mode_change(spark: SparkSession, folder: str) -> DataFrame:
    """Entry change with all modes summed per area and matched day pair."""
    return Study(spark, folder).combined


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Entry change of Bus, Rail and all modes beside the transit index, per area and day."""
    return Study(spark, folder).compare


def distance_by_area(spark: SparkSession, folder: str, excluded_days=None) -> DataFrame:
    """Mean squared gap between entry change and index per series and area, without the
    excluded days (default: the study's)."""
    return Study(spark, folder).distances(excluded_days)


def distance_by_area_skipping_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared gap per series and area over the days that have both values: missing
    index days are left out of the sum and the count instead of blanking the area."""
    study = Study(spark, folder)
    return comparison.distance_by_area(study.compare, None, study.settings, skip_nulls=True)


def rail_outage_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How much the outage rule moves the area scores: the distance per series and area with
    only bus outage days removed beside the same score with rail outage days removed too.
    Both start from one stored roll-up; the second rebuilds only the small period, match
    and comparison tables."""
    study = Study(spark, folder)
    s = study.settings
    pooled = matching.pooled_outage_days(study.outages, s)
    wider = comparison.distance_by_area(study.compare_with_outages(pooled), None, s)
    return comparison.outage_rule_effect(study.distances(), wider)


def distance_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared gap per series and weekday, pooled over areas."""
    return Study(spark, folder).distances_by_weekday()


def distance_scorecard_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Area score table (all modes, Rail, Bus side by side), written and returned."""
    study = Study(spark, folder)
    return study.store(comparison.distance_scorecard_by_area(study.distances(), study.settings), "distance_scorecard_by_area")


def distance_scorecard_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday score table, written and returned."""
    study = Study(spark, folder)
    card = comparison.distance_scorecard_by_weekday(study.distances_by_weekday(), study.settings)
    return study.store(card, "distance_scorecard_by_weekday")


def top_change_days_per_area(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Each area's ``n`` days of largest absolute entry change per series, ties kept."""
    return Study(spark, folder).top_days(n)


def extreme_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days many areas rank among their largest entry changes, per series."""
    return Study(spark, folder).extremes()


def extreme_day_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Extreme-day score table (all modes, Rail, Bus side by side), written and returned."""
    study = Study(spark, folder)
    return study.store(comparison.extreme_day_scorecard(study.extremes(), study.settings), "extreme_day_scorecard")


def bus_tracking_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the transit index tracks bus boardings in each study area: from the raw
    tables through the snapshots, Bus series, 2020-12-23 left out. The score table is
    written and returned."""
    study = Study(spark, folder)
    scores = study.distances().where("series = 'Bus'").drop("series")
    return study.store(scores, "bus_tracking_by_area")


def score(study: Study) -> dict[str, DataFrame]:
    """Writes the area, weekday and extreme-day score tables of a study; returns them as
    stored."""
    s = study.settings
    return {
        "distance_scorecard_by_area": study.store(
            comparison.distance_scorecard_by_area(study.distances(), s), "distance_scorecard_by_area"
        ),
        "distance_scorecard_by_weekday": study.store(
            comparison.distance_scorecard_by_weekday(study.distances_by_weekday(), s), "distance_scorecard_by_weekday"
        ),
        "extreme_day_scorecard": study.store(
            comparison.extreme_day_scorecard(study.extremes(), s), "extreme_day_scorecard"
        ),
    }


def scoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole scoring job: ingest to snapshots, then score from the stored snapshots.
    Returns the area score table."""
    from ridership.plans.ingest import ingest_run

    ingest_run(spark, folder)
    return score(Study(spark, folder, from_snapshots=True))["distance_scorecard_by_area"]


def area_band_change(spark: SparkSession, folder: str) -> DataFrame:
    """Entry change per study area and time band beside the rest of the area's day: where the
    peaks fell most."""
    study = Study(spark, folder)
    kept = batches.keep_latest_files(study.extracts, study.settings)
    areas = geography.mobility_areas(study.mobility)
    totals = study.store(rollups.daily_area_band_totals(kept, study.lookup, areas, study.settings), "daily_area_band_totals")
    return matching.area_band_change(totals, study.outages, study.settings)


def measure_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each of the six mobility measures moves with the entry change, per series
    and area."""
    study = Study(spark, folder)
    return comparison.measure_correlation(study.compare, study.mobility, MEASURES)


def gap_free_change(spark: SparkSession, folder: str) -> DataFrame:
    """An unbroken daily entry change per series and area, estimated from the transit index
    where the taps have no match; the table is stored."""
    study = Study(spark, folder)
    return study.store(comparison.gap_free_change(study.compare, study.mobility), "gap_free_change")


def holdout_estimate_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the mobility measures can stand in for missing taps: each month's entry change
    estimated from what the other months show. The table is stored."""
    study = Study(spark, folder)
    errors = estimates.holdout_errors(study.compare, study.mobility, MEASURES, study.settings)
    return study.store(errors, "holdout_errors")


def release_zone_counts(spark: SparkSession, folder: str, least: int = 10) -> DataFrame:
    """Monthly taps per zone for publishing, without counts below ``least`` and without a way to
    work them out. The released table is stored."""
    study = Study(spark, folder)
    kept = batches.keep_latest_files(study.extracts, study.settings)
    counts = release.monthly_zone_counts(kept, study.lookup, study.settings)
    return study.store(release.hide_small_counts(counts, least), "released_zone_counts")


def zone_types(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """``k`` kinds of zones by when people tap in and out there, and how much each kind's taps
    changed. The zones' profiles are stored, so the taps are read once."""
    study = Study(spark, folder)
    kept = batches.keep_latest_files(study.extracts, study.settings)
    cells = study.store(kinds.zone_cells(kept, study.settings), "zone_cells")
    return kinds.zone_types(study.store(kinds.zone_profiles(cells), "zone_profiles"), k)
