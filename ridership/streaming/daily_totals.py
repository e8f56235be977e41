"""Daily area totals kept up to date as weekly extract files are delivered.

Every delivery is summed to what each file contributes per day, area, mode and direction, and
that table is kept. So nothing is read twice: when a resent file replaces another of its batch,
the other's contribution is subtracted, and when a file arrives in parts, each part is added.
Only the days that change are written again.

The store is a log. A delivery writes its contributions and the new totals of the days it
touches under names of their own, and is in force once its marker under ``_commits/`` exists.
A day's totals are those of the last delivery that touched it. A delivery that is handed over
again after a stop starts afresh, or is skipped if it was in force already.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridership.functions.dates import parse_day
from ridership.functions.numeric import sum_or_zero
from ridership.functions.text import batch_of
from ridership.operators.geography import attach_area
from ridership.operators.rollups import AREA_KEYS
from ridership.settings import DEFAULT_SETTINGS, StudySettings
from ridership.sources import files
from ridership.sources.taps import scan_tap_extracts
from ridership.streaming.files import run_to_end, start_tap_stream

_TOTALS = "day date, area string, mode string, direction string, total bigint, rows bigint"
SCHEMAS = {
    "contributions": f"batch string, source_file string, {_TOTALS}",
    "totals": f"{_TOTALS}, delivery bigint",
}
_COMMITS = "_commits"


def _in_force(spark: SparkSession, root: str) -> dict[int, str]:
    """Number and folder name of each finished delivery."""
    return {int(name.partition("-")[0]): name for name in files.list_names(spark, f"{root}/{_COMMITS}")}


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    folders = [f"{root}/{table}/{name}" for name in _in_force(spark, root).values()]
    return spark.read.schema(SCHEMAS[table]).parquet(*folders) if folders else spark.createDataFrame([], SCHEMAS[table])


def _write(df: DataFrame, root: str, table: str, name: str) -> DataFrame:
    path = f"{root}/{table}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(SCHEMAS[table]).parquet(path)


def read_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals of every day so far: day, area, mode, direction, total and rows."""
    totals = _read(spark, root.rstrip("/"), "totals")
    latest = F.max("delivery").over(Window.partitionBy("day"))
    return totals.withColumn("latest", latest).where((F.col("delivery") == F.col("latest")) & (F.col("rows") > 0)).select(*AREA_KEYS, "total", "rows")


def contributions_of(raw: DataFrame, lookup: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """What each file among the extract rows adds per day, area, mode and direction.

    A delivery holds many zones but few areas. Areas are attached before the first sum, so each
    task sums its rows to few groups and little is shuffled. Days are parsed once per group."""
    placed = attach_area(scan_tap_extracts(raw), lookup, settings)
    by_text = placed.groupBy("source_file", "trafficdate", "area", "mode", "direction").agg(
        sum_or_zero("taps").alias("total"), F.count(F.lit(1)).alias("rows")
    )
    dated = by_text.withColumn("day", parse_day("trafficdate")).withColumn("batch", batch_of("source_file"))
    return dated.groupBy("batch", "source_file", *AREA_KEYS).agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))


def changes_of(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """What new contributions change in the totals, as amounts to add per day, area, mode and
    direction. Of each batch only the file with the greatest name counts: rows of that file
    are added, and those of the file that counted before are taken back."""
    batches = F.broadcast(new.select("batch").distinct())
    both = new.withColumn("is_new", F.lit(True)).unionByName(
        earlier.join(batches, "batch", "left_semi").withColumn("is_new", F.lit(False))
    )
    batch = Window.partitionBy("batch")
    counts = F.max("source_file").over(batch)
    counted = F.max(F.when(~F.col("is_new"), F.col("source_file"))).over(batch)
    rows = both.withColumn("counts", counts).withColumn("counted", counted)
    own = F.col("source_file")
    sign = F.when(F.col("is_new") & (own == F.col("counts")), 1).when(
        ~F.col("is_new") & (own == F.col("counted")) & (own != F.col("counts")), -1
    )
    return rows.withColumn("sign", sign).where("sign is not null").groupBy(*AREA_KEYS).agg(
        F.sum(F.col("sign") * F.col("total")).alias("total"), F.sum(F.col("sign") * F.col("rows")).alias("rows")
    )


def apply_delivery(
    raw: DataFrame, delivery: int, root: str, lookup: DataFrame, settings: StudySettings = DEFAULT_SETTINGS
) -> None:
    """Takes the extract rows of one delivery (``raw``, a static frame) into the totals at
    ``root``. ``delivery`` is its number; a number already in force is skipped."""
    spark, root = raw.sparkSession, root.rstrip("/")
    if delivery in _in_force(spark, root):
        return
    name = f"{delivery:012d}-{uuid.uuid4().hex[:12]}"
    new = _write(contributions_of(raw, lookup, settings), root, "contributions", name)
    changes = changes_of(new, _read(spark, root, "contributions"))
    # At most one row per calendar day.
    touched = F.broadcast(changes.select(F.col("day").alias("touched")).distinct())
    before = read_daily_totals(spark, root).join(touched, F.col("day").eqNullSafe(F.col("touched")), "left_semi")
    after = before.unionByName(changes).groupBy(*AREA_KEYS).agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
    # A group without rows stays in the log, so that a day that lost all its groups is known to be empty.
    _write(after.withColumn("delivery", F.lit(delivery).cast("bigint")), root, "totals", name)
    files.create_marker(spark, f"{root}/{_COMMITS}/{name}")


def run_daily_totals(
    spark: SparkSession,
    landing: str,
    root: str,
    lookup: DataFrame,
    settings: StudySettings = DEFAULT_SETTINGS,
    **options,
) -> DataFrame:
    """Takes in every file delivered to ``landing`` so far and returns the totals, the same as
    :func:`ridership.operators.rollups.daily_area_totals` over all files. ``options`` are those
    of :func:`ridership.streaming.files.start_tap_stream`."""

    def take_in(raw: DataFrame, delivery: int) -> None:
        apply_delivery(raw, delivery, root, lookup, settings)

    run_to_end(start_tap_stream(spark, landing, f"{root.rstrip('/')}/checkpoint", take_in, **options))
    return read_daily_totals(spark, root)
