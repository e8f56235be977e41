"""Series views of the comparison: long tables for charts, value ranks, the rank trend and
the weekday run of one area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridership.functions.dates import month_label, weekday
from ridership.functions.numeric import nan_to_null
from ridership.settings import DEFAULT_SETTINGS

MEASURE_NAMES = ("change", "transit_stations")


def _one_series(compare: DataFrame, series: str) -> DataFrame:
    return compare.where(F.col("series") == series)


def measures_long(compare: DataFrame, series: str = "Bus") -> DataFrame:
    """Each compared row of one series as two rows, measure 'change' and measure
    'transit_stations' with that column's value; nulls and NaN stay as rows."""
    rows = _one_series(compare, series).select("series", "area", "day", *MEASURE_NAMES)
    return rows.unpivot(["series", "area", "day"], list(MEASURE_NAMES), "measure", "value")


def comparison_series(
    compare: DataFrame,
    series: str = "Bus",
    lower: float = -110.0,
    upper: float | None = None,
) -> DataFrame:
    """The long table behind the per-area charts: area, day, 'MMM yyyy' month label,
    measure and value, with values outside [lower, upper] (inclusive) or NaN blanked to
    null, not clamped. The upper bound defaults to 20, or 10 for the combined series."""
    if upper is None:
        upper = 10.0 if series == DEFAULT_SETTINGS.combined_series else 20.0
    long = measures_long(compare, series)
    v = F.col("value")
    kept = F.when(~F.isnan(v) & v.between(F.lit(lower), F.lit(upper)), v)
    return long.select("series", "area", "day", month_label("day").alias("month"), "measure", kept.alias("value"))


def series_days(compare: DataFrame, series: str = "Bus") -> DataFrame:
    """Compared rows of one series, one per (area, day): repeats from repeated index rows
    are dropped; if two index values differed, the lower one is kept."""
    rows = _one_series(compare, series).select("area", "day", "cycle", "base_day", "change", "transit_stations").distinct()
    w = Window.partitionBy("area", "day").orderBy(nan_to_null("transit_stations").asc_nulls_last())
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def _value_order(value: str):
    return [nan_to_null(value).asc_nulls_last(), F.col("cycle").asc(), F.col("base_day").asc(), F.col("day").asc()]


def rank_by_value(days: DataFrame) -> DataFrame:
    """Per area and measure ('change', 'transit_stations'), the days numbered 1..k by
    ascending value; null and NaN last; ties broken by cycle, baseline day, then day."""
    long = days.unpivot(["area", "day", "cycle", "base_day"], list(MEASURE_NAMES), "measure", "value")
    w = Window.partitionBy("area", "measure").orderBy(*_value_order("value"))
    return long.select("area", "measure", "day", "value", F.row_number().over(w).alias("rank"))


def transfer_rank(days: DataFrame) -> DataFrame:
    """Each area's days with the rank their tap change holds in the area's series, so the
    index can be read on the same axis."""
    w = Window.partitionBy("area").orderBy(*_value_order("change"))
    return days.select("area", "day", "change", "transit_stations", F.row_number().over(w).alias("rank"))


def stack_ranked_series(ranked: DataFrame) -> DataFrame:
    """Both measures of each ranked day as rows on the tap-change rank."""
    return ranked.unpivot(["area", "day", "rank"], list(MEASURE_NAMES), "measure", "value")


def rank_trend(ranked: DataFrame) -> DataFrame:
    """Per area, the least-squares line transit_stations = intercept + slope * rank over the
    days whose index is finite; ``n`` days used. Slope and intercept are null when fewer
    than two days are used or all ranks are equal."""
    y = F.col("transit_stations")
    finite = y.isNotNull() & ~F.isnan(y) & (F.abs(y) != F.lit(float("inf")))
    yy = F.when(finite, y)
    x = F.col("rank").cast("double")
    n = F.regr_count(yy, x)
    return ranked.groupBy("area").agg(
        n.alias("n"),
        F.when(n >= 2, F.regr_slope(yy, x)).alias("slope"),
        F.when(n >= 2, F.regr_intercept(yy, x)).alias("intercept"),
    )


def weekday_sequence(matched: DataFrame, area: str = "Kelmarsh", dow: int = 4) -> DataFrame:
    """One area's matched changes on one weekday (Sunday = 1), all modes and directions,
    numbered in order of cycle, baseline day, direction, mode and day."""
    rows = matched.where((F.col("area") == area) & (weekday("day") == dow))
    w = Window.partitionBy("area").orderBy("cycle", "base_day", "direction", "mode", "day")
    return rows.select(F.row_number().over(w).alias("seq"), "day", "mode", "direction", "change")


def preview_rows(mobility: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` rows in a total order: area, day, then every measure in column
    order, all ascending with nulls last. Runs as a distributed top-k."""
    order = [F.col(c).asc_nulls_last() for c in mobility.columns]
    return mobility.orderBy(*order).limit(n)
