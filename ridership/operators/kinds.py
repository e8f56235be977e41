"""Kinds of zones, told apart by when people tap in and out there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridership.functions.dates import weekday
from ridership.functions.numeric import percent_change, squared_gap, sum_or_zero
from ridership.settings import DEFAULT_SETTINGS, StudySettings

CELL = ("direction", "time_band", "weekend")
# Searches from different starting points; the one that leaves the least spread counts.
STARTS = 64


def zone_cells(
    kept: DataFrame, settings: StudySettings = DEFAULT_SETTINGS, years: tuple[int, int] = (2019, 2021), last_month: int = 8
) -> DataFrame:
    """(zone, direction, time_band, weekend, taps, base, later): the taps before the current period,
    and those from January to ``last_month`` of both ``years``. Rows without a zone or day are left
    out, missing counts are skipped."""
    day, taps = F.col("day"), F.col("taps")

    def months_of(year: int) -> Column:
        return F.when((F.year(day) == year) & (F.month(day) <= last_month), taps)

    rows = kept.where("zone is not null and day is not null").withColumn("weekend", weekday(day).isin(1, 7))
    return rows.groupBy("zone", *CELL).agg(
        sum_or_zero(F.when(day <= F.lit(settings.current_after), taps)).alias("taps"),
        sum_or_zero(months_of(years[0])).alias("base"),
        sum_or_zero(months_of(years[1])).alias("later"),
    )


def zone_profiles(cells: DataFrame) -> DataFrame:
    """(zone, taps, base, later, counts, profile) of the zones with taps: ``counts`` holds their taps
    per direction, time band and weekday or weekend, ``profile`` the shares. The length of both
    depends on the time bands in use, not on the number of zones."""
    used = cells.where("taps != 0").select(*CELL).distinct().sort(*CELL).collect()
    own = [F.when(F.struct(*CELL).eqNullSafe(F.struct(*[F.lit(v).cast(t) for v, t in zip(cell, ("string", "string", "boolean"), strict=True)])), F.col("taps")) for cell in used]
    zones = cells.groupBy("zone").agg(
        *[F.sum(name).alias(name) for name in ("taps", "base", "later")],
        F.array(*[sum_or_zero(taps) for taps in own]).cast("array<bigint>").alias("counts"),
    )
    return zones.where("taps > 0").withColumn("profile", F.transform("counts", lambda n: n / F.col("taps")))


def _nearest(centres: list[list[float]]) -> Column:
    """(dist, centre): the squared distance of a profile to the nearest centre and its place; of
    equally near ones the first."""

    def dist(centre: list[float]) -> Column:
        gaps = F.zip_with("profile", F.array(*[F.lit(x) for x in centre]), squared_gap)
        return F.aggregate(gaps, F.lit(0.0), lambda a, b: a + b)

    return F.array_min(F.array(*[F.struct(dist(c).alias("dist"), F.lit(i).alias("centre")) for i, c in enumerate(centres)]))


def _pooled(zones: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Profiles of the pooled taps of the zones nearest to each centre."""
    cells = [F.sum(F.col("counts")[i]) for i in range(len(centres[0]))]
    rows = zones.groupBy(_nearest(centres)["centre"].alias("centre")).agg(F.sum("taps").alias("taps"), F.array(*cells).alias("counts"))
    return [[n / row.taps for n in row.counts] for row in rows.sort("centre").collect()]


def _points(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    taps, profiles = batch.column(0), batch.column(1)
    return profiles.flatten().to_numpy().reshape(len(profiles), -1), taps.to_numpy().astype(float)


def _gaps(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to each centre of every search."""
    flat = centres.reshape(-1, centres.shape[2])
    gaps = (points**2).sum(axis=1)[:, None] - 2 * points @ flat.T + (flat**2).sum(axis=1)
    return np.maximum(gaps, 0).reshape(len(points), *centres.shape[:2])


def _add_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """One more centre for each search: a zone drawn with a chance in proportion to its taps times
    the squared distance to the centres so far. The zone with the shortest waiting time wins."""
    starts, turn = centres.shape[:2]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([turn, TaskContext.get().partitionId()])
        for batch in batches:
            if batch.num_rows:
                profiles, taps = _points(batch)
                gap = _gaps(profiles, centres).min(axis=2) if turn else np.ones((len(taps), starts))
                wait = rng.exponential(size=gap.shape) / np.maximum(taps[:, None] * gap, 1e-300)
                first = wait.argmin(axis=0)
                columns = [np.arange(starts), wait[first, np.arange(starts)], list(profiles[first])]
                yield pa.record_batch([pa.array(c) for c in columns], names=["start", "wait", "profile"])

    drawn = points.mapInArrow(draw, "start long, wait double, profile array<double>")
    rows = drawn.groupBy("start").agg(F.min_by("profile", "wait").alias("profile")).sort("start").collect()
    return np.concatenate([centres, np.array([row.profile for row in rows])[:, None]], axis=1)


def _move_centres(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(centres moved to the pooled profile of their zones, spread before the move) per search."""
    starts, k, cells = centres.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((starts, k, cells + 2))  # shares, taps, spread
        for batch in batches:
            profiles, taps = _points(batch)
            gaps = _gaps(profiles, centres)
            own = (gaps.argmin(axis=2)[:, :, None] == np.arange(k)) * taps[:, None, None]
            sums[:, :, :cells] += np.tensordot(own, profiles, axes=(0, 0))
            sums[:, :, cells] += own.sum(axis=0)
            sums[:, :, cells + 1] += (own * gaps).sum(axis=0)
        yield pa.record_batch([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "value"])

    added = points.mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    sums = added.sort("place").toPandas()["value"].to_numpy().reshape(starts, k, cells + 2)
    taps = sums[:, :, cells : cells + 1]
    return np.where(taps > 0, sums[:, :, :cells] / np.maximum(taps, 1), centres), sums[:, :, cells + 1].sum(axis=1)


def type_centres(zones: DataFrame, k: int, starts: int = STARTS) -> list[list[float]]:
    """Profiles of ``k`` types that leave little spread (taps times squared distance) within them.
    Each is the profile of its zones' pooled taps, and no zone is nearer to another type. With ``k``
    or fewer different profiles, each of them is a type.

    All searches advance together, so a step reads the profiles once. Only sums per search and type
    reach the driver."""
    few = [row.profile for row in zones.select("profile").distinct().limit(k + 1).collect()]
    if len(few) <= k:
        return sorted(few)
    points = zones.select("taps", "profile")
    found = np.zeros((starts, 0, len(few[0])))
    for _ in range(k):
        found = _add_centres(points, found)
    found, spread = _move_centres(points, found)
    before = np.inf
    while spread.sum() < before * (1 - 1e-4):
        before = spread.sum()
        found, spread = _move_centres(points, found)
    centres, seen = found[spread.argmin()].tolist(), []
    while centres not in seen:  # until no zone changes its type
        seen.append(centres)
        centres = _pooled(zones, centres)
    return centres


def zone_types(zones: DataFrame, k: int = 5, starts: int = STARTS) -> DataFrame:
    """(zone, type, taps, dist, change) of the profiles in ``zones``, which should be a stored table.
    Types are numbered by falling number of zones, then falling taps. ``change`` is the type's
    percentage change between the compared months, null without taps in the earlier ones."""
    centres = type_centres(zones, k, starts)
    if not centres:
        return zones.select("zone", F.lit(None).cast("int").alias("type"), "taps", F.lit(0.0).alias("dist"), F.lit(None).cast("double").alias("change"))
    placed = zones.select("zone", "taps", "base", "later", _nearest(centres).alias("near")).select("*", "near.*")
    types = placed.groupBy("centre").agg(F.count("*").alias("zones"), *[F.sum(name).alias(name) for name in ("taps", "base", "later")])
    order = Window.orderBy(F.desc("zones"), F.desc("taps"), "centre")  # over one row per type
    change = F.when(F.col("base") != 0, percent_change("base", "later"))
    types = types.select("centre", F.row_number().over(order).alias("type"), change.alias("change"))
    return placed.join(F.broadcast(types), "centre").select("zone", "type", "taps", "dist", "change")
