"""Faults in the three sources that would distort the scores, counted item by item."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.functions.dates import parse_day
from ridership.operators import matching
from ridership.operators.joins import broadcast_if_small
from ridership.settings import DEFAULT_SETTINGS, StudySettings
from ridership.sources.calendar import calendar_spine

# Faults that a tap row can have.
ROW_CHECKS = ("day_unread", "zone_missing", "zone_unknown", "taps_missing")


def tag_tap_rows(kept: DataFrame, lookup: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """(day, mode, direction, faults, rows): the kept extract rows, counted per day, mode,
    direction and list of the checks that they fail.

    Rows are counted per zone and travel-day text first, so the day is parsed and the zone
    looked up once per group, and a zone with many rows is no hot key. The table is as small
    as the daily totals, and every check of tap rows or days can be answered from it."""
    per_zone = kept.groupBy("trafficdate", "zone", "mode", "direction", F.col("taps").isNull().alias("no_taps")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = lookup.select("zone").where("zone is not null").distinct().withColumn("known", F.lit(True))
    per_zone = per_zone.join(broadcast_if_small(known, settings.broadcast_row_limit), "zone", "left")
    per_zone = per_zone.withColumn("day", parse_day("trafficdate"))
    failed = (
        F.col("day").isNull(),
        F.col("zone").isNull(),
        F.col("zone").isNotNull() & F.col("known").isNull(),
        F.col("no_taps"),
    )
    faults = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in zip(ROW_CHECKS, failed, strict=True)]))
    return per_zone.groupBy("day", "mode", "direction", faults.alias("faults")).agg(F.sum("rows").alias("rows"))


def _counts(items: DataFrame, checks: dict[str, Column], size: Column | None = None) -> DataFrame:
    """(check_name, failed, total) per check over the items; ``size`` is how many one row stands for."""
    size = F.lit(1) if size is None else size

    def count(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, size)), F.lit(0)).cast("bigint")

    counted = items.agg(*[count(failed).alias(name) for name, failed in checks.items()], count(F.lit(True)).alias("total"))
    return counted.unpivot("total", list(checks), "check_name", "failed").select("check_name", "failed", "total")


def quality_checks(
    tagged: DataFrame, lookup: DataFrame, mobility: DataFrame, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """(check_name, failed, total), one row per check, also when nothing fails. ``tagged`` is a
    stored table of :func:`tag_tap_rows`.

    Tap rows: ``day_unread``, ``zone_missing``, ``zone_unknown``, ``taps_missing``. Calendar days:
    ``day_absent`` (no tap row), ``bus_exit_outage``. Zones of the lookup: ``zone_repeated``. Areas
    of the mobility index: ``area_without_zones``. Its areas and days: ``index_repeated`` (several
    rows), ``index_missing`` (no transit value in some row)."""
    spine = calendar_spine(tagged.sparkSession, settings.calendar_first_day, settings.calendar_last_day)
    # Both have at most one row per calendar day.
    seen = F.broadcast(tagged.select("day").distinct().withColumn("seen", F.lit(True)))
    outages = matching.outage_day_list(matching.outage_days(tagged, settings), settings).withColumn("outage", F.lit(True))
    days = spine.join(seen, "day", "left").join(F.broadcast(outages), "day", "left")
    per_zone = lookup.groupBy("zone").agg(F.count(F.lit(1)).alias("listed"))
    named = lookup.select("area").distinct().withColumn("named", F.lit(True))
    areas = mobility.select("area").distinct().join(named, "area", "left")
    index = mobility.groupBy("area", "day").agg(
        F.count(F.lit(1)).alias("given"), F.bool_or(F.col(settings.transit_measure).isNull()).alias("missing")
    )
    parts = [
        _counts(tagged, {name: F.array_contains("faults", name) for name in ROW_CHECKS}, F.col("rows")),
        _counts(days, {"day_absent": F.col("seen").isNull(), "bus_exit_outage": F.col("outage").isNotNull()}),
        _counts(per_zone, {"zone_repeated": F.col("listed") > 1}),
        _counts(areas, {"area_without_zones": F.col("named").isNull()}),
        _counts(index, {"index_repeated": F.col("given") > 1, "index_missing": F.col("missing")}),
    ]
    return reduce(DataFrame.unionByName, parts)
