"""Incremental ingest of weekly tap extracts with Structured Streaming.

Extract files land in a folder as they are delivered, one file per extract, each row with
its ``source_file``. A file stream picks up only the files it has not seen; its checkpoint
(in the snapshot's folder, which should be under the shared folder) records them, so a
restarted run resumes after the last committed micro-batch. With the available-now
trigger a run takes in everything delivered so far and stops, which suits a weekly job.

The snapshot is stored partitioned by delivery batch and by the delivery that brought the rows,
next to a winners table with one row per batch naming the file that counts. For each delivery:

1. the newest file of each batch among the new files is found (one row per file);
2. it is taken in unless the batch's current file has a greater name, as in the batch ingest
   (a resend re-delivers a whole batch; an older file arriving late is ignored; a further part
   of the current file is added);
3. the rows taken in get the parsed day and their zone's area, and are written to partitions of
   their own;
4. the winners table is written as a new version.

Readers keep the rows of the winning files only. So a resend writes one week's rows, never the
whole snapshot, and late rows stay in the batch that delivered them, exactly as in the batch
ingest. A delivery handed over again writes the same partitions again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ridership.operators import batches, geography
from ridership.operators.joins import broadcast_if_small
from ridership.settings import DEFAULT_SETTINGS, StudySettings
from ridership.sources import snapshots
from ridership.sources.taps import scan_tap_extracts
from ridership.streaming.files import run_to_end, start_tap_stream

# The stored snapshot, with the same columns as the batch ingest's tap snapshot.
INCREMENTAL_SNAPSHOT_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("batch", StringType()), StructField("day", DateType())]
    + [StructField(c, StringType()) for c in ("zone", "area", "mode", "direction", "time_band")]
    + [StructField("taps", LongType())]
)


def _paths(root: str) -> tuple[str, str, str]:
    root = root.rstrip("/")
    return f"{root}/data", f"{root}/winners", f"{root}/checkpoint"


def apply_new_extracts(
    raw: DataFrame,
    root: str,
    lookup: DataFrame,
    settings: StudySettings = DEFAULT_SETTINGS,
    delivery: str | None = None,
) -> int:
    """Adds the extract rows of newly delivered files (``raw``, a static frame such as one
    micro-batch) to the snapshot at ``root``. Returns the number of batches that changed.
    The same ``delivery`` handed over again replaces its own rows; by default each call is a
    delivery of its own."""
    spark = raw.sparkSession
    data_path, winners_path, _ = _paths(root)
    extracts = scan_tap_extracts(raw)
    newest = batches.winning_files(extracts)
    current = None
    if snapshots.latest_version(spark, winners_path) is not None:
        current = snapshots.read_table(spark, winners_path)
        stored = current.withColumnRenamed("source_file", "current_file")
        newest = (
            newest.join(stored, "batch", "left")
            .where(F.col("current_file").isNull() | (F.col("source_file") >= F.col("current_file")))
            .select("batch", "source_file")
        )
    newest = broadcast_if_small(newest, settings.broadcast_row_limit)
    replaced = newest.count()
    if replaced == 0:
        return 0
    kept = extracts.join(newest, ["batch", "source_file"], "left_semi")
    rows = geography.enrich_with_area(kept, lookup, settings)
    rows = rows.select(*INCREMENTAL_SNAPSHOT_SCHEMA.names, F.lit(delivery or uuid.uuid4().hex).alias("delivery"))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with snapshots.unsorted_partitions(spark):
        writer.partitionBy("batch", "delivery").parquet(data_path)
    winners = newest if current is None else current.join(newest.select("batch"), "batch", "left_anti").unionByName(newest)
    snapshots.write_table(winners, winners_path)
    return replaced


def start_tap_ingest(
    spark: SparkSession,
    landing: str,
    root: str,
    lookup: DataFrame,
    settings: StudySettings = DEFAULT_SETTINGS,
    **options,
) -> StreamingQuery:
    """Starts the stream from the ``landing`` folder into the snapshot at ``root``. ``options``
    are those of :func:`ridership.streaming.files.start_tap_stream`."""

    def take_in(df: DataFrame, delivery: int) -> None:
        apply_new_extracts(df, root, lookup, settings, str(delivery))

    return start_tap_stream(spark, landing, _paths(root)[2], take_in, **options)


def read_incremental_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot at ``root``: the rows of each batch's current file, with the batch read back
    as text."""
    data_path, winners_path, _ = _paths(root)
    rows = spark.read.schema(INCREMENTAL_SNAPSHOT_SCHEMA).parquet(data_path)
    winners = broadcast_if_small(snapshots.read_table(spark, winners_path), DEFAULT_SETTINGS.broadcast_row_limit)
    return rows.join(winners, ["batch", "source_file"], "left_semi").select(*INCREMENTAL_SNAPSHOT_SCHEMA.names)


def run_tap_ingest(
    spark: SparkSession,
    landing: str,
    root: str,
    lookup: DataFrame,
    settings: StudySettings = DEFAULT_SETTINGS,
    **options,
) -> DataFrame:
    """Takes in every file delivered to ``landing`` so far and returns the snapshot."""
    run_to_end(start_tap_ingest(spark, landing, root, lookup, settings, **options))
    return read_incremental_snapshot(spark, root)
