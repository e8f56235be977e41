"""When tap rows arrive: how complete recent days are, and rows that two deliveries share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridership.functions.numeric import sum_or_zero
from ridership.operators.joins import broadcast_if_small
from ridership.operators.sieve import KEY_BITS, shared_keys


def arrivals(kept: DataFrame) -> DataFrame:
    """(day, mode, week, taps): taps per day and mode, and the Monday of the week whose extract
    delivered them. Rows without a day, and those of batches not named by a date, are left out."""
    dated = F.when(F.col("batch").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("batch").try_cast("date"))
    rows = kept.groupBy("trafficdate", "day", "batch", "mode").agg(F.sum("taps").alias("taps"))
    rows = rows.withColumn("week", F.trunc(dated, "week")).where(F.col("day").isNotNull() & F.col("week").isNotNull())
    return rows.groupBy("day", "mode", "week").agg(sum_or_zero("taps").alias("taps"))


def arrival_completeness(arrived: DataFrame) -> DataFrame:
    """Per day and mode: its age in weeks, the taps that have arrived, which part of the final
    total they are likely to be, and the total to expect. ``arrived`` is a stored table of
    :func:`arrivals`.

    Late taps are those of a later week's file. How much a total grows in its k-th week is
    taken from the days that are at least k weeks old. A day's total has still to grow by all
    the factors of the weeks ahead of it. Everything after ``arrived`` is as small as the
    calendar.
    """
    latest = arrived.agg(F.max("week")).scalar()
    since = F.trunc("day", "week")

    def weeks(to: Column) -> Column:
        return F.greatest(F.floor(F.datediff(to, since) / 7), F.lit(0)).cast("int")

    rows = arrived.withColumn("lag", weeks(F.col("week"))).withColumn("age", weeks(latest))
    days = rows.groupBy("day", "mode", "age").agg(F.sum("taps").alias("arrived"))
    # The taps that a total of k weeks or more had before its k-th week: those with a shorter
    # lag, less those of days that are younger. A day's rows are never later than its age.
    by_lag = rows.groupBy("mode", F.col("lag").alias("at")).agg(F.sum("taps").alias("before"), F.sum(F.when(F.col("lag") > 0, F.col("taps"))).alias("late"))
    by_age = days.groupBy("mode", F.col("age").alias("at")).agg((-F.sum("arrived")).alias("before"), F.lit(0).cast("bigint").alias("late"))
    steps = by_lag.unionByName(by_age).groupBy("mode", "at").agg(F.sum("before").alias("before"), sum_or_zero("late").alias("late"))
    in_order = Window.partitionBy("mode").orderBy("at")
    before = F.sum("before").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    growth = F.when(F.col("before") > 0, 1 + F.col("late") / F.col("before")).otherwise(F.lit(1.0))
    steps = steps.withColumn("before", before).withColumn("growth", growth)
    ahead = F.coalesce(F.product("growth").over(in_order.rowsBetween(1, Window.unboundedFollowing)), F.lit(1.0))
    steps = steps.select(F.col("mode").alias("of_mode"), "at", ahead.alias("ahead"))
    same = F.col("mode").eqNullSafe(F.col("of_mode")) & (F.col("age") == F.col("at"))
    return days.join(F.broadcast(steps), same).select(
        "day", "mode", "age", "arrived", (1 / F.col("ahead")).alias("completeness"), (F.col("arrived") * F.col("ahead")).alias("expected")
    )


ROW = ("day", "zone", "mode", "direction", "time_band", "taps")


# Most hashes of shared rows that are broadcast; beyond, the rows are joined to them by a shuffle.
BROADCAST_HASHES = 20_000_000


def maybe_shared(kept: DataFrame) -> DataFrame:
    """The rows that several files hold, and a few others.

    Only four bytes of each row's hash are shuffled to find them, so the rest of the work is as
    large as what the files share."""
    row_hash = F.xxhash64(*ROW)
    shared = broadcast_if_small(shared_keys(kept.where("source_file is not null").select(row_hash, "source_file")), BROADCAST_HASHES)
    return kept.withColumn("key", F.shiftrightunsigned(row_hash, 64 - KEY_BITS)).join(shared, "key", "left_semi").drop("key")


def repeated_deliveries(kept: DataFrame) -> DataFrame:
    """Per file: its rows, the other file that shares most of them, and how many it shares, in
    rows and in percent. A row that two files hold several times is shared as often as the one
    with fewer copies holds it.

    Rows held by one file only are left out before any is shuffled. The others are grouped by who
    holds them and how often, so files are paired once per such group, not once per row.
    """
    sizes = kept.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    held = maybe_shared(kept).groupBy(*ROW, "source_file").agg(F.count(F.lit(1)).alias("copies"))
    holders = F.sort_array(F.collect_list(F.struct("source_file", "copies"))).alias("holders")
    groups = held.groupBy(*ROW).agg(holders).where(F.size("holders") > 1).groupBy("holders").agg(F.count(F.lit(1)).alias("times"))
    one = groups.select("holders", "times", F.explode("holders").alias("one"))
    pairs = one.select("one", "times", F.explode("holders").alias("other")).where("one.source_file != other.source_file")
    shared = pairs.groupBy(F.col("one.source_file").alias("source_file"), F.col("other.source_file").alias("other_file")).agg(
        F.sum(F.least("one.copies", "other.copies") * F.col("times")).alias("shared")
    )
    best = Window.partitionBy("source_file").orderBy(F.desc("shared"), "other_file")
    shared = shared.withColumn("place", F.row_number().over(best)).where("place = 1")
    return sizes.join(shared, "source_file", "left").select(
        F.col("source_file").alias("file"), "rows", "other_file",
        F.coalesce("shared", F.lit(0)).alias("shared"),
        (F.lit(100.0) * F.coalesce("shared", F.lit(0)) / F.col("rows")).alias("share"),
    )
