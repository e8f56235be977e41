"""Data-quality reports: calendar gaps, zero days, value lists, extents, unparsed dates and
column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridership.functions.dates import days_since_epoch
from ridership.operators.joins import broadcast_if_small
from ridership.settings import DEFAULT_SETTINGS, StudySettings
from ridership.sources import snapshots
from ridership.sources.calendar import calendar_spine


def complete_calendar(network: DataFrame, settings: StudySettings = DEFAULT_SETTINGS, copies: int = 1) -> DataFrame:
    """Daily network totals laid over the study calendar: every totals row whose day is in
    the calendar, plus one row per calendar day without any, with null mode, direction and
    total, label 'NA NA' and ``absent`` true. Rows outside the calendar are left out.
    ``copies`` > 1 repeats each added day, as a calendar with several rows per day would."""
    first, last = settings.calendar_first_day, settings.calendar_last_day
    spark = network.sparkSession
    present = network.where(F.col("day").between(F.lit(first), F.lit(last))).select(
        "day", "mode", "direction", "label", "total", F.lit(False).alias("absent")
    )
    spine = calendar_spine(spark, first, last, copies)
    gaps = spine.join(present.select("day").distinct(), "day", "left_anti").select(
        "day",
        F.lit(None).cast("string").alias("mode"),
        F.lit(None).cast("string").alias("direction"),
        F.lit("NA NA").alias("label"),
        F.lit(None).cast("bigint").alias("total"),
        F.lit(True).alias("absent"),
    )
    return present.unionByName(gaps)


def zero_count_days(network: DataFrame) -> DataFrame:
    """Distinct (day, mode, direction, label) whose network total is exactly 0; a null
    total (some count missing) is not 0, and a day with no rows is not listed."""
    return (
        network.where(F.col("day").isNotNull() & (F.col("total") == 0))
        .select("day", "mode", "direction", "label")
        .distinct()
    )


def count_distinct_zones(taps: DataFrame) -> DataFrame:
    """Distinct zone codes (null counting as one more value when present), distinct
    non-null zones without an area, and rows with a null zone. One partial aggregation by
    zone first, so the hot zone collapses on each task."""
    per_zone = taps.groupBy("zone").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(F.col("area").isNull()).alias("no_area"),
    )
    return per_zone.agg(
        F.count(F.lit(1)).alias("zones"),
        F.count_if(F.col("zone").isNotNull() & F.col("no_area")).alias("unknown_zones"),
        F.coalesce(F.sum(F.when(F.col("zone").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_zone_rows"),
    )


def rows_per_zone(rows: DataFrame) -> DataFrame:
    """(zone, rows): rows per zone, a missing zone counting as one zone. The partial step
    on every task collapses the hot zone before the shuffle."""
    return rows.groupBy("zone").agg(F.count(F.lit(1)).alias("rows"))


def zone_row_shares(per_zone: DataFrame, lookup: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` zones of :func:`rows_per_zone` holding the most rows, in a fixed order
    (rows descending, then zone with the missing zone first): ``rank``, the zone, its
    ``rows``, its ``share`` of all rows in percent, and ``in_lookup``.

    ``per_zone`` is read three times (the top ``n`` as a distributed take-ordered, the
    total as a scalar subquery, and the lookup check), so it should be a stored table,
    not a plan over the taps. Only the ``n`` chosen zones meet the lookup, as a broadcast
    side."""
    total = per_zone.agg(F.sum("rows")).scalar()
    top = per_zone.orderBy(F.desc("rows"), F.asc_nulls_first("zone")).limit(n)
    known = (
        lookup.select("zone").join(F.broadcast(top.select("zone")), "zone", "left_semi")
        .distinct()
        .withColumn("in_lookup", F.lit(True))
    )
    order = Window.orderBy(F.desc("rows"), F.asc_nulls_first("zone"))
    return top.join(known, "zone", "left").select(
        F.row_number().over(order).alias("rank"),
        "zone",
        "rows",
        (F.lit(100.0) * F.col("rows") / total).alias("share"),
        F.coalesce(F.col("in_lookup"), F.lit(False)).alias("in_lookup"),
    )


def tap_value_lists(taps: DataFrame, columns: tuple[str, ...] = ("mode", "direction", "time_band")) -> DataFrame:
    """Per column and distinct value (null is a value of its own; case and blanks count):
    the rows with that value. The combinations are counted once, then unpivoted."""
    combos = taps.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    long = combos.unpivot("rows", list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.sum("rows").alias("rows"))


def date_extent(taps: DataFrame, mobility: DataFrame) -> DataFrame:
    """First and last day of each source with its row count and rows without a day; the
    extent is unknown (null) when any row has no day."""

    def one(df: DataFrame, name: str) -> DataFrame:
        nulls = F.count_if(F.col("day").isNull())
        return df.agg(
            F.lit(name).alias("source"),
            F.count(F.lit(1)).alias("rows"),
            nulls.alias("rows_without_day"),
            F.when(nulls == 0, F.min("day")).alias("first_day"),
            F.when(nulls == 0, F.max("day")).alias("last_day"),
        )

    return one(taps, "taps").unionByName(one(mobility, "mobility"))


def unparsed_dates(extracts: DataFrame) -> DataFrame:
    """Extract rows whose travel-day text does not read as a calendar date."""
    return extracts.where(F.col("day").isNull())


def unparsed_date_summary(failing: DataFrame) -> DataFrame:
    """Per distinct failing text: rows that carry it and the files they came from."""
    return failing.groupBy("trafficdate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
    )


QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def value_frequencies(df: DataFrame, summarised: tuple[str, ...]) -> DataFrame:
    """One row per (column index, distinct value) with its row count ``k``, nulls included.
    Summarised columns carry their value as a double (dates as days since 1970-01-01) in
    ``num``; the others as text in ``text``. One scan; each task's partial aggregation
    collapses repeated values before the shuffle, so the table is as small as the
    distinct values, however many rows there are."""
    types = dict(df.dtypes)
    entries = []
    for i, c in enumerate(df.columns):
        if c in summarised:
            num = days_since_epoch(c).cast("double") if types[c] == "date" else F.col(c).cast("double")
            text = F.lit(None).cast("string")
        else:
            num = F.lit(None).cast("double")
            text = F.col(c).cast("string")
        entries.append(F.struct(F.lit(i).alias("i"), text.alias("text"), num.alias("num")))
    return (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .groupBy("e.i", "e.text", "e.num")
        .agg(F.count(F.lit(1)).alias("k"))
    )


def column_profile(df: DataFrame, summarised: tuple[str, ...]) -> DataFrame:
    """One row per column: Spark type name, rows, nulls and distinct non-null values; for
    the ``summarised`` columns (numbers and dates, dates as days since 1970-01-01) also the
    minimum, quartiles, median, maximum and mean of the non-null values. Quartiles are exact,
    interpolated linearly between order statistics at 0-based position (n - 1) * p; they
    are read off cumulative counts of the value-frequency table, which is stored, so ``df`` is
    read once and no task ever holds a column's values. NaN counts as a value, not a null."""
    types = dict(df.dtypes)
    freq = snapshots.store(value_frequencies(df, summarised), snapshots.table_path(df.sparkSession, "value_frequencies"))
    present = F.col("text").isNotNull() | F.col("num").isNotNull()
    basic = freq.groupBy("i").agg(
        F.sum("k").alias("rows"),
        F.coalesce(F.sum(F.when(~present, F.col("k"))), F.lit(0)).alias("nulls"),
        F.count_if(present).alias("distinct"),
        F.min("num").alias("min"),
        F.max("num").alias("max"),
        (F.sum(F.col("num") * F.col("k")) / F.sum(F.when(F.col("num").isNotNull(), F.col("k")))).alias("mean"),
    )
    by_value = Window.partitionBy("i").orderBy("num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numeric = (
        freq.where(F.col("num").isNotNull())
        .withColumn("cum", F.sum("k").over(by_value))
        .withColumn("n", F.sum("k").over(Window.partitionBy("i")))
    )
    quartile_aggs = []
    for name, p in QUARTILES:
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        quartile_aggs += [
            F.min(F.when(F.col("cum") > lo, F.col("num"))).alias(f"{name}_lo"),
            F.min(F.when(F.col("cum") > hi, F.col("num"))).alias(f"{name}_hi"),
            F.first(pos - lo).alias(f"{name}_frac"),
        ]
    quartiles = numeric.groupBy("i").agg(*quartile_aggs).select(
        "i",
        *[
            (F.col(f"{n}_lo") + F.col(f"{n}_frac") * (F.col(f"{n}_hi") - F.col(f"{n}_lo"))).alias(n)
            for n, _ in QUARTILES
        ],
    )
    names = F.array(*[F.lit(c) for c in df.columns])
    type_names = F.array(*[F.lit(types[c]) for c in df.columns])
    # One row per summarised column: small by construction.
    return basic.join(F.broadcast(quartiles), "i", "left").select(
        F.element_at(names, F.col("i") + 1).alias("column_name"),
        F.element_at(type_names, F.col("i") + 1).alias("type"),
        "rows", "nulls", "distinct",
        *[F.col(c).cast("double").alias(c) for c in ("min", "q1", "median", "q3", "max", "mean")],
    )


def zone_days(extracts: DataFrame) -> DataFrame:
    """Distinct (zone, mode, day) of tap rows with a day; the zone may be null."""
    return extracts.where(F.col("day").isNotNull()).select("zone", "mode", "day").distinct()


def silent_zones(seen: DataFrame, least_days: int = 7, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stretches of at least ``least_days`` days on which a zone has no row of a mode although
    the network has some, after a day on which the zone has one: closures and dead readers.

    ``seen`` is a stored table of :func:`zone_days`. Days on which the whole mode is missing
    are skipped. ``resumed`` tells whether the zone reports the mode again. The mode's days are
    numbered in a small table, so a stretch is a jump between two rows of one zone and mode."""
    whole = Window.partitionBy("mode")
    by_day = whole.orderBy("day")
    calendar = seen.select("mode", "day").distinct().select(
        F.col("mode").alias("of_mode"), F.col("day").alias("on_day"),
        F.row_number().over(by_day).alias("place"),
        F.lag("day").over(by_day).alias("day_before"),
        F.lead("day").over(by_day).alias("day_after"),
        F.count(F.lit(1)).over(whole).alias("mode_days"),
        F.max("day").over(whole).alias("mode_end"),
    )
    calendar = broadcast_if_small(calendar, settings.broadcast_row_limit)
    same = F.col("mode").eqNullSafe(F.col("of_mode")) & (F.col("day") == F.col("on_day"))
    per_zone = Window.partitionBy("zone", "mode").orderBy("place")
    following = F.lead("place").over(per_zone)
    return (
        seen.where(F.col("zone").isNotNull()).join(calendar, same)
        .select(
            "zone", "mode",
            F.col("day_after").alias("first_day"),
            F.coalesce(F.lead("day_before").over(per_zone), F.col("mode_end")).alias("last_day"),
            (F.coalesce(following, F.col("mode_days") + 1) - F.col("place") - 1).cast("bigint").alias("days"),
            following.isNotNull().alias("resumed"),
        )
        .where(F.col("days") >= max(1, least_days))
    )
