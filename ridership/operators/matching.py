"""Baseline matching: pair each current-period day with the baseline day of the same cycle,
week of year and weekday, and take the percentage change of the daily area totals.

Everything here works on daily area totals, a table bounded by days x areas x modes x
directions, so its joins are small whatever the size of the taps. The baseline windows
are attached by a generator expression, not a join: each day carries the array of cycles
whose windows contain it, and is exploded once per cycle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridership.functions.dates import match_key, week_of_year, weekday, year_cycle
from ridership.functions.numeric import percent_change
from ridership.settings import DEFAULT_SETTINGS, StudySettings

MATCH_KEYS = ("cycle", "week", "dow", "area", "mode", "direction")


def outage_days(totals: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """(mode, day) for each outage mode and current-period day on which the mode has rows
    but no exit row in any area. Works on any table with one row per existing (day, area,
    mode, direction) group, such as the daily area totals; zero and null counts count as
    present, and a day with no rows of the mode is not listed."""
    return (
        totals.where((F.col("day") > F.lit(settings.current_after)) & F.col("mode").isin(*settings.outage_modes))
        .groupBy("mode", "day")
        .agg(F.bool_or(F.col("direction") == settings.exit_direction).alias("has_exit"))
        .where(~F.col("has_exit"))
        .select("mode", "day")
    )


def outage_day_list(outages: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """The days of the outage mode that filter both periods. At most one row per calendar
    day, so it is always small enough to broadcast."""
    return F.broadcast(outages.where(F.col("mode") == settings.outage_mode).select("day").distinct())


def pooled_outage_days(outages: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """The outage days of every checked mode, each listed under the outage mode, so that the
    periods built with them lose every day on which any checked mode lost its exit rows,
    not only the days of the outage mode."""
    return outages.select(F.lit(settings.outage_mode).alias("mode"), "day").distinct()


def _calendar_tags(day: Column) -> list[Column]:
    w = week_of_year(day)
    d = weekday(day)
    return [w, d]


def current_period(a1: DataFrame, outages: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily area totals after the current-period start, less the outage days (removed for
    every mode and direction), with cycle, week, weekday and match key. Null areas stay."""
    rows = a1.where(F.col("day") > F.lit(settings.current_after))
    rows = rows.join(outage_day_list(outages, settings), "day", "left_anti")
    cycle = year_cycle("day", settings.first_cycle_year)
    week, dow = _calendar_tags(F.col("day"))
    return rows.select(
        "day", "area", "mode", "direction", "total",
        cycle.alias("cycle"), week.alias("week"), dow.alias("dow"),
    ).withColumn("match_key", match_key("cycle", "week", "dow"))


def _cycles_of(day: Column, settings: StudySettings) -> Column:
    """Array of the cycles whose baseline windows contain ``day`` (inclusive bounds)."""
    tagged = []
    for c in settings.cycles:
        inside = reduce(
            lambda a, b: a | b,
            [day.between(F.lit(w.first_day), F.lit(w.last_day)) for w in settings.baseline_windows if w.cycle == c],
        )
        tagged.append(F.when(inside, F.lit(c).cast("int")))
    return F.filter(F.array(*tagged), lambda x: x.isNotNull())


def baseline_period(a1: DataFrame, outages: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily area totals of the baseline windows, one row per cycle a day serves, less the
    outage days. The date bounds reach the scan of a stored totals table."""
    first = min(w.first_day for w in settings.baseline_windows)
    last = max(w.last_day for w in settings.baseline_windows)
    rows = a1.where(F.col("day").between(F.lit(first), F.lit(last)))
    rows = rows.join(outage_day_list(outages, settings), "day", "left_anti")
    week, dow = _calendar_tags(F.col("day"))
    return rows.select(
        F.explode(_cycles_of(F.col("day"), settings)).alias("cycle"),
        F.col("day").alias("base_day"),
        "area", "mode", "direction",
        F.col("total").alias("base_total"),
        week.alias("week"), dow.alias("dow"),
    ).withColumn("match_key", match_key("cycle", "week", "dow"))


def align_periods(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer pairing of baseline and current rows on cycle, week, weekday, area, mode
    and direction, a null area meeting a null area. Keys come from whichever side is
    present; ``matched`` is true when both are."""
    b = baseline.alias("b")
    c = current.alias("c")
    cond = reduce(
        lambda x, y: x & y,
        [F.col(f"b.{k}").eqNullSafe(F.col(f"c.{k}")) for k in MATCH_KEYS],
    )
    joined = b.join(c, cond, "full")
    keys = [F.coalesce(F.col(f"b.{k}"), F.col(f"c.{k}")).alias(k) for k in ("cycle", "week", "dow")]
    return joined.select(
        *keys,
        F.coalesce(F.col("b.match_key"), F.col("c.match_key")).alias("match_key"),
        *[F.coalesce(F.col(f"b.{k}"), F.col(f"c.{k}")).alias(k) for k in ("area", "mode", "direction")],
        F.col("b.base_day").alias("base_day"),
        F.col("c.day").alias("day"),
        F.col("b.base_total").alias("base_total"),
        F.col("c.total").alias("total"),
        (F.col("b.base_day").isNotNull() & F.col("c.day").isNotNull()).alias("matched"),
    )


def matched_change(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Current rows paired with their baseline row (equal cycle, week, weekday, area, mode
    and direction); unpaired rows and null areas are dropped. ``change`` is the percentage
    change of the total; a zero baseline gives Infinity or NaN, which stay."""
    cur = current.where(F.col("area").isNotNull())
    base = baseline.where(F.col("area").isNotNull()).drop("match_key")
    return base.join(cur, list(MATCH_KEYS), "inner").select(
        "cycle", "match_key", "area", "mode", "direction", "base_day", "day", "base_total", "total",
        percent_change("base_total", "total").alias("change"),
    )


def combined_mode_change(matched: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Entry rows summed over the modes that matched, per cycle, key, area and matched day
    pair; the change is recomputed from the summed totals (not averaged)."""
    entries = matched.where(F.col("direction") == settings.entry_direction)
    return (
        entries.groupBy("cycle", "match_key", "area", "base_day", "day")
        .agg(F.sum("base_total").alias("base_total"), F.sum("total").alias("total"))
        .select(
            "cycle", "match_key", "area",
            F.lit(settings.combined_series).alias("mode"),
            F.lit(settings.entry_direction).alias("direction"),
            "base_day", "day", "base_total", "total",
            percent_change("base_total", "total").alias("change"),
        )
    )


def network_change(a1: DataFrame, outages: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Network-wide matched change per mode and direction: daily totals summed over every
    area (rows of unknown zones included) are paired and compared as :func:`matched_change`
    pairs area totals. The totals table is already one row per day, area, mode and
    direction, so this adds one small aggregation."""
    network = (
        a1.groupBy("day", "mode", "direction")
        .agg(F.sum("total").alias("total"))
        .withColumn("area", F.lit(settings.network_area))
    )
    matched = matched_change(baseline_period(network, outages, settings), current_period(network, outages, settings))
    return matched.drop("area")


def band_change(band_totals: DataFrame, outages: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Network-wide matched change per time band: each current day's total of a band, mode
    and direction against the matched baseline day's total of the same band. The periods
    are built as for areas, with the band in the area's place; bands are then paired
    null-safe, so rows without a band form their own series instead of being dropped."""
    as_area = band_totals.withColumnRenamed("time_band", "area")
    b = baseline_period(as_area, outages, settings).alias("b")
    c = current_period(as_area, outages, settings).alias("c")
    cond = reduce(lambda x, y: x & y, [F.col(f"b.{k}").eqNullSafe(F.col(f"c.{k}")) for k in MATCH_KEYS])
    return b.join(c, cond, "inner").select(
        F.col("b.cycle").alias("cycle"), F.col("c.match_key").alias("match_key"),
        F.col("b.area").alias("time_band"), F.col("b.mode").alias("mode"), F.col("b.direction").alias("direction"),
        F.col("b.base_day").alias("base_day"), F.col("c.day").alias("day"),
        F.col("b.base_total").alias("base_total"), F.col("c.total").alias("total"),
        percent_change("b.base_total", "c.total").alias("change"),
    )


def area_band_change(totals: DataFrame, outages: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Matched change per area and time band over all modes, days and cycles, beside the change
    of the area's other bands together; ``gap`` is negative where the band fell more than the
    rest of the day. ``totals`` has one row per day, area, time band, mode and direction.

    Area and band are paired as one value in the area's place, so a missing band is a band of
    its own."""
    placed = totals.withColumn("area", F.struct("area", "time_band"))
    pairs = matched_change(baseline_period(placed, outages, settings), current_period(placed, outages, settings))
    bands = pairs.groupBy(F.col("area.area").alias("area"), F.col("area.time_band").alias("time_band")).agg(
        F.count_distinct("day").alias("days"), F.sum("base_total").alias("base_total"), F.sum("total").alias("total")
    )
    whole = Window.partitionBy("area")
    bands = bands.withColumns({
        "rest_base": F.sum("base_total").over(whole) - F.col("base_total"),
        "rest_total": F.sum("total").over(whole) - F.col("total"),
        "bands": F.count(F.lit(1)).over(whole),
    })
    return bands.select(
        "area", "time_band", "days", "base_total", "total",
        percent_change("base_total", "total").alias("change"),
        F.when(F.col("bands") > 1, percent_change("rest_base", "rest_total")).alias("rest_change"),
    ).withColumn("gap", F.col("change") - F.col("rest_change"))
