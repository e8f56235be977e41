"""Exploration jobs: the daily mean index, the chart series per area, value ranks and the
rank trend, each from the folder of raw tables; and the whole exploration run from the
stored snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ridership.operators import rollups, series, shifts
from ridership.plans.study import Study


def daily_mean_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean of the transit index over the study areas; unknown when any is missing."""
    study = Study(spark, folder)
    return rollups.daily_mean_index(study.mobility, study.settings)


def comparison_series(spark: SparkSession, folder: str, name: str = "Bus") -> DataFrame:
    """Long chart table of one series (Bus, Rail or bus_rail): change and index per area and
    day, out-of-range values blanked."""
    return series.comparison_series(Study(spark, folder).compare, name)


def measures_long(spark: SparkSession, folder: str, name: str = "Bus") -> DataFrame:
    """One series' change and index of each area and day as (measure, value) rows."""
    return series.measures_long(Study(spark, folder).compare, name)


def rank_by_value(spark: SparkSession, folder: str, name: str = "Bus") -> DataFrame:
    """Days of each area's change and index in one series ranked by value, missing last."""
    return series.rank_by_value(Study(spark, folder).series_days(name))


def transfer_rank(spark: SparkSession, folder: str, name: str = "Bus") -> DataFrame:
    """Each area's index values on the rank of their day's change in one series."""
    return Study(spark, folder).ranked(name)


def stack_ranked_series(spark: SparkSession, folder: str, name: str = "Bus") -> DataFrame:
    """One series' change and index stacked on the tap-change rank."""
    return series.stack_ranked_series(Study(spark, folder).ranked(name))


def rank_trend_by_area(spark: SparkSession, folder: str, name: str = "Bus") -> DataFrame:
    """Per area, the least-squares line of the index against one series' change rank."""
    return series.rank_trend(Study(spark, folder).ranked(name))


def weekday_sequence(spark: SparkSession, folder: str, area: str = "Kelmarsh", dow: int = 4) -> DataFrame:
    """One area's matched changes on one weekday (Sunday = 1), numbered in time order."""
    return series.weekday_sequence(Study(spark, folder).matched, area, dow)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First six rows of the prepared mobility table in a fixed total order."""
    return series.preview_rows(Study(spark, folder).mobility, 6)


def explore(study: Study) -> dict[str, DataFrame]:
    """Writes the daily mean index, the Bus chart series and the rank trend of a study."""
    ranked = study.ranked("Bus")
    return {
        "daily_mean_index": study.store(rollups.daily_mean_index(study.mobility, study.settings), "daily_mean_index"),
        "comparison_series": study.store(series.comparison_series(study.compare, "Bus"), "comparison_series"),
        "rank_trend_by_area": study.store(series.rank_trend(ranked), "rank_trend_by_area"),
    }


def exploration_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploration job: ingest to snapshots, then the daily mean index, chart
    series and rank trend from the stored snapshots. Returns the rank trend."""
    from ridership.plans.ingest import ingest_run

    ingest_run(spark, folder)
    return explore(Study(spark, folder, from_snapshots=True))["rank_trend_by_area"]


def level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an area's ridership or mobility index moved to a lasting new level, for Bus,
    Rail and all modes together."""
    study = Study(spark, folder)
    names = (*study.settings.compared_modes, study.settings.combined_series)
    every = reduce(DataFrame.unionByName, [series.comparison_series(study.compare, name) for name in names])
    return shifts.level_shifts(every)
