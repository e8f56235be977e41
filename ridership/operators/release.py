"""Monthly taps per zone in a form that can be published: small counts are hidden, and so are
enough others that none can be worked out from the area's total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridership.functions.dates import month_start, parse_day
from ridership.functions.numeric import sum_or_zero
from ridership.operators.joins import broadcast_if_small
from ridership.settings import DEFAULT_SETTINGS, StudySettings

GROUP = ("month", "area", "mode", "direction")


def monthly_zone_counts(kept: DataFrame, lookup: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """(month, area, zone, mode, direction, count) of the rows with a zone and a day. A zone listed
    in several areas belongs to the first by name; zones without an area are left out. Taps are
    summed per travel-day text first, so the day is parsed once per group."""
    by_text = kept.where("zone is not null").groupBy("trafficdate", "zone", "mode", "direction").agg(sum_or_zero("taps").alias("taps"))
    month = month_start(parse_day("trafficdate"))
    counts = by_text.withColumn("month", month).where("month is not null").groupBy("month", "zone", "mode", "direction").agg(F.sum("taps").alias("count"))
    areas = lookup.groupBy("zone").agg(F.min("area").alias("area")).where("area is not null")
    return counts.join(broadcast_if_small(areas, settings.broadcast_row_limit), "zone").select("month", "area", "zone", "mode", "direction", "count")


def hide_small_counts(counts: DataFrame, least: int = 10) -> DataFrame:
    """(month, area, zone, mode, direction, taps, area_taps): the counts, null where hidden, beside
    the sum of their group (month, area, mode, direction).

    Counts from 1 to ``least`` - 1 are hidden. While a group's hidden counts are just one or sum to
    less than ``least``, its smallest shown count above 0 is hidden too, ties by zone. Counts are
    hidden from the smallest up, so whether one is hidden depends only on how many smaller ones
    there are and on their sum. If all are hidden and that isn't enough, the group's sum is
    hidden instead. Zeros are always shown."""
    group = Window.partitionBy(*GROUP)
    # Zeros first: they neither count nor add up.
    before = group.orderBy("count", "zone").rowsBetween(Window.unboundedPreceding, -1)
    positive = F.col("count") > 0
    smaller, their_sum = F.count_if(positive).over(before), F.coalesce(F.sum("count").over(before), F.lit(0))
    small = positive & (F.col("count") < least)
    rows = counts.withColumns({
        "any_small": F.bool_or(small).over(group),
        "not_enough": (smaller == 1) | (their_sum < least),
        "area_taps": F.sum("count").over(group),
    })
    rows = rows.withColumn("hidden", F.col("any_small") & positive & (small | F.col("not_enough")))
    hidden = F.count_if("hidden").over(group), F.sum(F.when(F.col("hidden"), F.col("count"))).over(group)
    told = F.col("any_small") & ((hidden[0] == 1) | (hidden[1] < least))
    return rows.select(
        "month", "area", "zone", "mode", "direction",
        F.when(~F.col("hidden"), F.col("count")).alias("taps"),
        F.when(~told, F.col("area_taps")).alias("area_taps"),
    )
