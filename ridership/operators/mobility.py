"""Preparing the mobility index for the study region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.functions.dates import parse_day
from ridership.functions.text import clean_area_name
from ridership.settings import DEFAULT_SETTINGS, StudySettings
from ridership.sources.mobility import MEASURE_SUFFIX, measure_columns


def prepare_mobility(mobility_raw: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report rows of the study region (``sub_region_1`` matches the region pattern, case
    counts) with cleaned area names; rows whose name is then the whole region, blank or
    null are dropped. Keeps ``area``, the parsed ``day`` and every measure column (any
    column whose name contains 'baseline', ignoring case) under its name without the
    '_percent_change_from_baseline' suffix. Repeated rows stay repeated."""
    area = clean_area_name("sub_region_2", settings.area_prefixes)
    measures = measure_columns(mobility_raw)
    return (
        mobility_raw.where(F.col("sub_region_1").rlike(settings.region_pattern))
        .select(
            area.alias("area"),
            parse_day(F.col("date").cast("string")).alias("day"),
            *[F.col(m).try_cast("double").alias(m.replace(MEASURE_SUFFIX, "", 1)) for m in measures],
        )
        .where(F.col("area").isNotNull() & ~F.col("area").isin(*settings.dropped_areas))
    )
