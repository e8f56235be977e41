"""Roll-ups of the taps: from zones and time bands to areas and days, and on to network
and grand totals.

The tap snapshot is read once into :func:`daily_area_rollup`, whose size is bounded by
days x areas x modes x directions however many tap rows there are; every other total is
derived from it. It keeps the count of null taps per group, so totals under the strict
null rule (one missing count makes the total unknown) can still be derived after the
nulls have been summed away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.functions.numeric import strict_mean, sum_or_zero
from ridership.functions.text import paste
from ridership.settings import DEFAULT_SETTINGS, StudySettings

AREA_KEYS = ("day", "area", "mode", "direction")


def daily_area_rollup(taps: DataFrame) -> DataFrame:
    """Per (day, area, mode, direction): total taps skipping nulls (0 when all are null),
    rows, and rows whose taps are null. Null day and null area form groups of their own.
    The aggregation is partial on each task first, so the hot zone's many rows per key
    collapse before the shuffle."""
    return taps.groupBy(*AREA_KEYS).agg(
        sum_or_zero("taps").alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("taps").isNull()).alias("null_rows"),
    )


def daily_area_rollup_from_extracts(
    kept: DataFrame, lookup: DataFrame, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The same roll-up as :func:`daily_area_rollup` over the snapshot, computed from the
    kept extract rows without building the snapshot row by row.

    Rows are first summed per (travel-day text, zone, mode, direction), which collapses
    time bands, stops and the hot zone in each task's partial aggregation. The day is then
    parsed, and the area attached, once per group instead of once per row; a zone listed k
    times in the lookup multiplies its group k times, exactly as it multiplies its rows.
    A second aggregation sums the groups up to areas."""
    from ridership.functions.dates import parse_day
    from ridership.operators.geography import attach_area

    per_zone = kept.groupBy("trafficdate", "zone", "mode", "direction").agg(
        sum_or_zero("taps").alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("taps").isNull()).alias("null_rows"),
    )
    dated = per_zone.withColumn("day", parse_day("trafficdate"))
    with_area = attach_area(dated, lookup, settings, grouped=True)
    return with_area.groupBy(*AREA_KEYS).agg(
        F.sum("total").alias("total"),
        F.sum("rows").alias("rows"),
        F.sum("null_rows").alias("null_rows"),
    )


def daily_band_totals(kept: DataFrame) -> DataFrame:
    """Network totals per day, time band, mode and direction from the kept extract rows:
    every row counted once, whatever its zone (no lookup is involved). A group whose counts
    are all missing totals 0. Rows are summed per travel-day text first, so each task's
    partial aggregation collapses zones and stops, and the day is parsed once per group."""
    from ridership.functions.dates import parse_day

    by_text = kept.groupBy("trafficdate", "time_band", "mode", "direction").agg(sum_or_zero("taps").alias("total"))
    return (
        by_text.withColumn("day", parse_day("trafficdate"))
        .groupBy("day", "time_band", "mode", "direction")
        .agg(F.sum("total").alias("total"))
    )


def daily_area_totals(rollup: DataFrame) -> DataFrame:
    """Total taps per day, area, mode and direction, with the rows summed."""
    return rollup.select(*AREA_KEYS, "total", "rows")


def _strict_total(rollup_total: str = "total", nulls: str = "null_rows"):
    return F.when(F.sum(nulls) == 0, F.sum(rollup_total))


def mode_direction_totals(rollup: DataFrame) -> DataFrame:
    """Grand totals per mode and direction; the total is null when any count is missing."""
    return rollup.groupBy("mode", "direction").agg(
        _strict_total().alias("total"),
        F.sum("rows").alias("rows"),
        F.sum("null_rows").alias("null_rows"),
    )


def daily_network_totals(rollup: DataFrame) -> DataFrame:
    """Daily totals per mode and direction over all areas (null area included); null when
    any count of the group is missing. ``label`` is mode and direction, e.g. 'Bus
    Entry/Boarding' (a missing part prints as 'NA')."""
    return rollup.groupBy("day", "mode", "direction").agg(
        _strict_total().alias("total"),
        F.sum("rows").alias("rows"),
    ).select("day", "mode", "direction", paste(" ", "mode", "direction").alias("label"), "total", "rows")


def presence_matrix(rollup: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per mode and day with any row: 1/0 columns for whether an entry row and an exit row
    exist. Zero and null counts still count as present."""
    return (
        rollup.where(F.col("day").isNotNull() & F.col("mode").isin(*settings.outage_modes))
        .groupBy("mode", "day")
        .agg(
            F.max(F.when(F.col("direction") == settings.entry_direction, 1).otherwise(0)).alias("entry"),
            F.max(F.when(F.col("direction") == settings.exit_direction, 1).otherwise(0)).alias("exit"),
        )
    )


def daily_mean_index(mobility: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per day: plain mean of the transit index over the day's rows (repeats count again),
    null when any of them is null; and the rows of the day."""
    m = settings.transit_measure
    return mobility.groupBy("day").agg(
        strict_mean(m).alias("mean_transit"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_area_band_totals(
    kept: DataFrame, lookup: DataFrame, areas: DataFrame, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Entry totals per day, area, time band, mode and direction for the given areas, from the
    kept extract rows. Rows are summed per zone before the area is attached."""
    from ridership.operators.geography import attach_area

    entries = kept.where(F.col("direction") == settings.entry_direction)
    per_zone = entries.groupBy("day", "zone", "time_band", "mode", "direction").agg(sum_or_zero("taps").alias("total"))
    placed = attach_area(per_zone, lookup, settings, grouped=True).join(F.broadcast(areas), "area", "left_semi")
    return placed.groupBy(*AREA_KEYS, "time_band").agg(F.sum("total").alias("total"))
