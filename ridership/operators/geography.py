"""Zones and areas: attaching each tap row's local authority, and checking how well the
taps cover the areas of the mobility report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.functions.text import clean_area_name
from ridership.operators.joins import has_at_most
from ridership.settings import DEFAULT_SETTINGS, StudySettings
from ridership.sources import snapshots

TAP_SNAPSHOT_COLUMNS = (
    "source_file", "batch", "day", "zone", "area", "mode", "direction", "time_band", "taps",
)


def enrich_with_area(taps: DataFrame, lookup: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Gives each tap row the area of its zone. A zone listed k times in the lookup gives k
    rows; an unknown or null zone gives one row with a null area.

    ``lookup`` is a scanned zone lookup (``zone``, ``area``). It has one row per zone and is
    broadcast when its size is within the limit, so the tap side is not shuffled and the
    hot interchange zone costs nothing extra. A larger lookup goes through
    :func:`join_in_parts` instead."""
    joined = attach_area(taps, lookup, settings)
    return joined.select(*[c for c in TAP_SNAPSHOT_COLUMNS if c in joined.columns])


def attach_area(
    rows: DataFrame, lookup: DataFrame, settings: StudySettings = DEFAULT_SETTINGS, grouped: bool = False
) -> DataFrame:
    """Left join of any rows with a ``zone`` column to the lookup's areas, keeping every
    column: a broadcast join when the lookup is within the limit, else
    :func:`join_in_parts`. Rows already ``grouped`` by zone hold no hot zone, so they take
    a plain shuffle join."""
    pairs = lookup.select("zone", "area")
    if has_at_most(pairs, settings.broadcast_row_limit):
        return rows.join(F.broadcast(pairs), "zone", "left")
    if grouped:
        return rows.join(pairs, "zone", "left")
    return join_in_parts(rows, pairs)


def join_in_parts(taps: DataFrame, pairs: DataFrame) -> DataFrame:
    """Left join to a lookup too large to broadcast, with the rows of busy zones dealt out.

    A first pass over the zones alone counts their rows. A zone with more rows than an average
    shuffle partition is cut into as many parts as it fills partitions, and its lookup rows are
    repeated for each part, so no task gets more than its share. There are fewer such zones than
    partitions, so their list is broadcast. Rows without a zone match nothing and are dealt to
    all partitions. The taps themselves are read once."""
    spark = taps.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = taps.groupBy("zone").agg(F.count(F.lit(1)).alias("_rows"))
    counts = snapshots.store(counts, snapshots.table_path(spark, "zone_rows"))
    filled = F.ceil(F.col("_rows") * partitions / counts.agg(F.sum("_rows")).scalar()).cast("int")
    busy = F.broadcast(counts.where("zone is not null").select("zone", filled.alias("_parts")).where("_parts > 1"))
    spread = F.xxhash64(*[F.col(c) for c in taps.columns])
    parts = F.when(F.col("zone").isNull(), partitions).otherwise(F.coalesce("_parts", F.lit(1)))
    dealt = taps.join(busy, "zone", "left").withColumn("_part", F.pmod(spread, parts).cast("int")).drop("_parts")
    every_part = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    repeated = pairs.join(busy, "zone", "left").select("zone", "area", F.explode(every_part).alias("_part"))
    return dealt.join(repeated, ["zone", "_part"], "left").drop("_part")


def mobility_areas(mobility: DataFrame) -> DataFrame:
    """The distinct areas of a prepared mobility table."""
    return mobility.select("area").distinct()


def observed_zones(mobility: DataFrame, lookup: DataFrame, taps: DataFrame) -> DataFrame:
    """One row per distinct (area, zone): each mobility area with every lookup zone whose
    area name equals it exactly (one null-zone row when there is none), and ``seen`` when
    the zone occurs in the taps. The areas are one row per place of the report and are
    broadcast, so the lookup is never shuffled by area."""
    areas = mobility_areas(mobility)
    known = lookup.select("area", "zone").join(F.broadcast(areas), "area").distinct()
    without = areas.join(known.select("area").distinct(), "area", "left_anti")
    pairs = known.unionByName(without.withColumn("zone", F.lit(None).cast("string")))
    seen = taps.select("zone").where(F.col("zone").isNotNull()).distinct().withColumn("seen", F.lit(True))
    return pairs.join(seen, "zone", "left").select(
        "area", "zone", F.coalesce(F.col("seen"), F.lit(False)).alias("seen")
    )


def area_coverage(observed: DataFrame) -> DataFrame:
    """Per mobility area: zones in the lookup (an unmatched area counts 1), zones seen in
    the taps, and the share seen in percent."""
    return observed.groupBy("area").agg(
        F.count(F.lit(1)).alias("zones"),
        F.count_if("seen").alias("present"),
    ).withColumn("perc", F.lit(100.0) * F.col("present") / F.col("zones"))


def zones_per_area(lookup_raw: DataFrame) -> DataFrame:
    """Per local-authority name of the lookup: rows, distinct zones and distinct authority
    codes, to spot authorities with few or repeated zones."""
    return lookup_raw.groupBy(F.col("lad19nm").alias("area")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("lsoa11cd").alias("zones"),
        F.count_distinct("lad19cd").alias("area_codes"),
    )


def area_name_report(mobility_raw: DataFrame, lookup: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """How each raw place name of the study region cleans to an area: one row per distinct
    ``sub_region_2`` with its cleaned ``area``, whether it is ``dropped`` (a whole-region or
    blank name), whether the lookup knows it, and its report rows."""
    names = (
        mobility_raw.where(F.col("sub_region_1").rlike(settings.region_pattern))
        .groupBy("sub_region_2")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("area", clean_area_name("sub_region_2", settings.area_prefixes))
    )
    known = lookup.select(F.col("area").alias("known_area")).distinct().withColumn("in_lookup", F.lit(True))
    dropped = F.col("area").isNull() | F.col("area").isin(*settings.dropped_areas)
    return names.join(known, names.area == known.known_area, "left").select(
        "sub_region_2",
        "area",
        dropped.alias("dropped"),
        F.coalesce(F.col("in_lookup"), F.lit(False)).alias("in_lookup"),
        "rows",
    )
