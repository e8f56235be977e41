"""Comparing the tap change with the mobility index: the paired series, the distance
scores by area and weekday, and the days of largest change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridership.functions.dates import weekday, weekday_label_of
from ridership.functions.numeric import squared_gap, strict_sum
from ridership.operators.geography import mobility_areas
from ridership.settings import DEFAULT_SETTINGS, StudySettings

SERIES_COLUMNS = ("series", "area", "day", "base_day", "cycle", "change")
COMPARE_COLUMNS = SERIES_COLUMNS + ("transit_stations",)


def entry_series(
    matched: DataFrame,
    combined: DataFrame,
    mobility: DataFrame,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Entry changes per series, for the areas of the mobility table only: one series per
    compared mode (its matched entry rows) and the combined series (all modes summed)."""
    per_mode = matched.where(
        (F.col("direction") == settings.entry_direction) & F.col("mode").isin(*settings.compared_modes)
    ).select(F.col("mode").alias("series"), *SERIES_COLUMNS[1:])
    summed = combined.select(F.lit(settings.combined_series).alias("series"), *SERIES_COLUMNS[1:])
    both = per_mode.unionByName(summed)
    return both.join(F.broadcast(mobility_areas(mobility)), "area", "left_semi").select(*SERIES_COLUMNS)


def compare_sources(series: DataFrame, mobility: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each series row beside the transit index of its area and day. Every mobility row of
    that area and day gives one output row (a repeated report row repeats the tap row);
    none gives one row with a null index."""
    m = settings.transit_measure
    index = mobility.select("area", "day", F.col(m).alias("transit_stations"))
    return series.join(index, ["area", "day"], "left").select(*COMPARE_COLUMNS)


def _kept_days(days: tuple | list) -> Column:
    """Rows whose day is not in ``days`` (a null day is kept); an empty list keeps all."""
    if not days:
        return F.lit(True)
    return F.col("day").isNull() | ~F.col("day").isin(*[F.lit(d) for d in days])


def _distance_aggs(skip_nulls: bool = False) -> list[Column]:
    gap = squared_gap("change", "transit_stations")
    if skip_nulls:
        return [F.sum(gap).alias("dist"), F.count(gap).alias("count")]
    return [strict_sum(gap).alias("dist"), F.count(F.lit(1)).alias("count")]


def distance_by_area(
    compare: DataFrame,
    excluded_days=None,
    settings: StudySettings = DEFAULT_SETTINGS,
    skip_nulls: bool = False,
) -> DataFrame:
    """Per series and area, leaving out ``excluded_days`` (default: the settings' list):
    ``dist``, the sum of squared gaps between change and index (null when any term is
    null), ``count`` rows, and ``adj_dist = dist / count``, a mean squared difference.
    With ``skip_nulls``, missing terms are left out instead: ``dist`` sums the known terms
    and ``count`` counts them, so one missing index day no longer blanks the area."""
    days = settings.excluded_days if excluded_days is None else tuple(excluded_days)
    return (
        compare.where(_kept_days(days))
        .groupBy("series", "area")
        .agg(*_distance_aggs(skip_nulls))
        .withColumn("adj_dist", F.when(F.col("count") > 0, F.col("dist") / F.col("count")))
    )


def outage_rule_effect(outage_mode_scores: DataFrame, all_outage_scores: DataFrame) -> DataFrame:
    """Per series and area, the distance scores of two outage rules side by side: ``days``
    and ``adj_dist`` with only the outage mode's days removed, ``days_all_outages`` and
    ``adj_dist_all_outages`` with the outage days of every checked mode removed, the days
    the wider rule removes. Both inputs come from
    :func:`distance_by_area`; a pair present on one side only keeps nulls for the other.
    The two means are left side by side rather than subtracted: a difference of two nearly
    equal floating sums would only show the order in which they were added."""
    a = outage_mode_scores.select("series", "area", F.col("count").alias("days"), "adj_dist")
    b = all_outage_scores.select(
        "series", "area",
        F.col("count").alias("days_all_outages"), F.col("adj_dist").alias("adj_dist_all_outages"),
    )
    return a.join(b, ["series", "area"], "full").select(
        "series", "area", "days", "adj_dist", "days_all_outages", "adj_dist_all_outages",
        (F.coalesce(F.col("days"), F.lit(0)) - F.coalesce(F.col("days_all_outages"), F.lit(0))).alias("days_removed"),
    )


def distance_by_weekday(compare: DataFrame, excluded_days=None, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """As :func:`distance_by_area`, per series and weekday of the day, pooled over areas;
    ``dow`` has Sunday = 1 and ``dow_label`` is 'Sun' to 'Sat'."""
    days = settings.excluded_days if excluded_days is None else tuple(excluded_days)
    return (
        compare.where(_kept_days(days))
        .groupBy("series", weekday("day").alias("dow"))
        .agg(*_distance_aggs())
        .select(
            "series", "dow", weekday_label_of("dow").alias("dow_label"), "dist", "count",
            (F.col("dist") / F.col("count")).alias("adj_dist"),
        )
    )


def _side_by_side(scores: DataFrame, key: list[str], value: str, names: dict[str, str], settings: StudySettings) -> DataFrame:
    """One row per key that has a combined-series row, with ``value`` of each series in
    its own column (null when the series has no row). One aggregate, no self-joins."""
    aggs = [
        F.max(F.when(F.col("series") == s, F.col(value))).alias(col)
        for s, col in names.items()
    ]
    has_combined = F.max(F.col("series") == settings.combined_series).alias("_has")
    return scores.groupBy(*key).agg(has_combined, *aggs).where("_has").drop("_has")


def distance_scorecard_by_area(dist: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per area with a combined-series score: mean squared gaps of the combined series,
    Rail and Bus side by side (``dist_b_r``, ``dist_r``, ``dist_b``)."""
    names = {settings.combined_series: "dist_b_r", "Rail": "dist_r", "Bus": "dist_b"}
    return _side_by_side(dist, ["area"], "adj_dist", names, settings)


def distance_scorecard_by_weekday(dist_dow: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per weekday with a combined-series score: the pooled mean squared gaps side by side."""
    names = {settings.combined_series: "dist_b_r", "Rail": "dist_r", "Bus": "dist_b"}
    return _side_by_side(dist_dow, ["dow", "dow_label"], "adj_dist", names, settings)


def top_change_days_per_area(series: DataFrame, n: int | None = None, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each series and area's ``n`` days of largest absolute change, ties at the edge kept:
    a day is kept when fewer than ``n`` days of its series and area have a strictly larger
    ``abs_change``, and ``rank`` is 1 plus that number. NaN changes are dropped; Infinity
    ranks first. Rows are taken once per (series, area, day), ignoring the index.

    The rank filter runs as a per-partition group limit before the window, so only the
    top rows of each area reach the window operator."""
    n = settings.extreme_days_per_area if n is None else n
    rows = (
        series.select("series", "area", "day", "change")
        .distinct()
        .where(F.col("change").isNotNull() & ~F.isnan("change"))
        .withColumn("abs_change", F.abs("change"))
    )
    w = Window.partitionBy("series", "area").orderBy(F.desc("abs_change"))
    return rows.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)


def extreme_days(top: DataFrame) -> DataFrame:
    """Per series and day kept by at least one area: how many areas kept it, the sum of
    their absolute changes (Infinity stays) and the weekday label."""
    return top.groupBy("series", "day").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("abs_change").alias("tot_change"),
    ).select("series", "day", weekday_label_of(weekday("day")).alias("dow_label"), "count", "tot_change")


def extreme_day_scorecard(extremes: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per day listed for any series: the area count and summed change of the combined
    series, Rail and Bus side by side; null where a series does not list the day."""
    cols = []
    for s, cnt, tot in (
        (settings.combined_series, "count_all", "tot_change_a"),
        ("Rail", "count_rail", "tot_change_r"),
        ("Bus", "count_bus", "tot_change_b"),
    ):
        cols.append(F.max(F.when(F.col("series") == s, F.col("count"))).alias(cnt))
        cols.append(F.max(F.when(F.col("series") == s, F.col("tot_change"))).alias(tot))
    return extremes.groupBy("day", "dow_label").agg(*cols)


def measure_correlation(compare: DataFrame, mobility: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Per series, area and mobility measure: Pearson's and Spearman's correlation of the
    measure with the entry change, over the ``days`` that have a finite change and a value.
    Repeated index rows of a day count once, as their mean. Both are null with fewer than two
    days or when one side is constant."""
    changes = compare.select("series", "area", "day", "change").distinct()
    daily = mobility.groupBy("area", "day").agg(*[F.avg(m).alias(m) for m in measures])
    pairs = changes.join(daily, ["area", "day"], "left").unpivot(
        ["series", "area", "change"], list(measures), "measure", "value"
    )
    infinite = F.col("change").isNull() | F.isnan("change") | (F.abs("change") == float("inf"))
    usable = ~infinite & F.col("value").isNotNull()
    # Unusable days stay as rows without values, so that every group is reported.
    keys = ["series", "area", "measure"]
    pairs = pairs.select(
        *keys, F.when(usable, F.col("change")).alias("x"), F.when(usable, F.col("value")).alias("y")
    )
    for side in ("x", "y"):
        order = Window.partitionBy(*keys).orderBy(F.col(side).asc_nulls_last())
        ties = F.count(F.lit(1)).over(Window.partitionBy(*keys, side))
        pairs = pairs.withColumn(f"{side}_rank", F.when(F.col(side).isNotNull(), F.rank().over(order) + (ties - 1) / 2))
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))

    def correlation(a: str, b: str) -> Column:
        r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

    return pairs.groupBy(*keys).agg(
        F.count("x").alias("days"),
        correlation("x", "y").alias("pearson"),
        correlation("x_rank", "y_rank").alias("spearman"),
    )


def gap_free_change(compare: DataFrame, mobility: DataFrame) -> DataFrame:
    """Entry change per series and area for every day that has a match or an index row. Days
    without a match get the value of a least-squares line of change on the transit index,
    fitted over the area's own days; ``error`` is the line's root mean square residual. With
    fewer than three fitted days, or one index value only, there is no line and the estimates
    are null."""
    index = mobility.where(F.col("day").isNotNull()).groupBy("area", "day").agg(F.avg("transit_stations").alias("index"))
    measured = compare.select("series", "area", "day", "change", F.lit(False).alias("estimated")).distinct()
    listed = measured.select("series", "area").distinct().join(index.select("area", "day"), "area")
    days = measured.select("series", "area", "day").unionByName(listed).distinct()
    rows = days.join(measured, ["series", "area", "day"], "left").join(index, ["area", "day"], "left")
    usable = F.col("index").isNotNull() & ~F.isnan("change") & (F.abs("change") < float("inf"))
    group = Window.partitionBy("series", "area")
    x, y = (F.when(usable, F.col(c)) for c in ("index", "change"))
    rows = rows.withColumns({
        "fitted_days": F.count(x).over(group),
        "varied": F.min(x).over(group) < F.max(x).over(group),
        "mean_x": F.avg(x).over(group),
        "mean_y": F.avg(y).over(group),
    })
    dx, dy = x - F.col("mean_x"), y - F.col("mean_y")
    slope = F.try_divide(F.sum(dx * dy).over(group), F.sum(dx * dx).over(group))
    rows = rows.withColumn("slope", F.when((F.col("fitted_days") >= 3) & F.col("varied"), slope))
    line = F.col("mean_y") + F.col("slope") * (F.col("index") - F.col("mean_x"))
    missed = F.when(usable, F.pow(F.col("change") - line, 2))
    estimated = F.col("estimated").isNull()
    return rows.select(
        "series", "area", "day", "index",
        F.when(estimated, line).otherwise(F.col("change")).alias("change"),
        estimated.alias("estimated"),
        "fitted_days",
        F.sqrt(F.avg(missed).over(group)).alias("error"),
    )
