"""Weekly delivery batches of tap extracts.

Each extract file belongs to a batch named by the first 10 characters of its file name (the
Monday of the delivery week). A resent file re-delivers a whole batch, and the file with
the greatest name wins; the rows of the batch's other files are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridership.operators.joins import broadcast_if_small
from ridership.settings import DEFAULT_SETTINGS, StudySettings


def files_per_batch(extracts: DataFrame) -> DataFrame:
    """(batch, source_file, rows): one row per file. Partial aggregation collapses each
    task's rows to one per file before the shuffle, so a large batch is no hot key."""
    return extracts.groupBy("batch", "source_file").agg(F.count(F.lit(1)).alias("rows"))


def latest_file_per_batch(extracts: DataFrame) -> DataFrame:
    """Per batch: the winning file (greatest name by byte order), the number of files, and
    the rows kept (of the winner) and replaced (of the other files)."""
    per_file = files_per_batch(extracts)
    return per_file.groupBy("batch").agg(
        F.max("source_file").alias("file"),
        F.count(F.lit(1)).alias("files"),
        F.max_by("rows", "source_file").alias("rows_kept"),
        (F.sum("rows") - F.max_by("rows", "source_file")).alias("rows_replaced"),
    )


def keep_latest_files(extracts: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows of the winning file of each batch only; exact repeats within it all stay.

    The winners table has one row per batch; its size is checked, then it is broadcast, so
    the tap rows are filtered where they are read, without a shuffle of the taps."""
    winners = broadcast_if_small(winning_files(extracts), settings.broadcast_row_limit)
    return extracts.join(winners, ["batch", "source_file"], "left_semi")


def winning_files(extracts: DataFrame) -> DataFrame:
    """(batch, source_file): the file with the greatest name in each batch.

    Distinct files first: a hash aggregation with a partial step on every task. The
    greatest name per batch is then picked by a window over one row per file; a string
    maximum grouped by batch would run as a sort-based aggregation over every tap row
    (the optimizer drops a distinct below a maximum, since the maximum ignores repeats)."""
    files = extracts.select("batch", "source_file").distinct()
    by_name = Window.partitionBy("batch").orderBy(F.col("source_file").desc())
    return files.withColumn("_r", F.row_number().over(by_name)).where(F.col("_r") == 1).drop("_r")


# Groups compared between the files of one batch.
CORRECTION_KEYS = ("day", "zone", "mode", "direction", "time_band")


def resend_corrections(extracts: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """What each re-delivery changed: for every batch with more than one file, each group
    (day, zone, mode, direction, time band) whose row count or summed taps differ between
    the winning file and a file it replaces. A group missing from one file shows 0 rows
    and null taps there; ``taps_change`` is the winning total less the replaced one, a
    missing total counting as 0.

    Only the rows of batches with several files are read past the scan (a broadcast join on
    the batch). Each is tagged as the winner's or the replaced file's, and one aggregation
    with a partial step sums both sides of every group."""
    files = extracts.select("batch", "source_file").distinct()
    winners = winning_files(extracts).withColumnRenamed("source_file", "winning_file")
    pairs = (
        files.join(winners, "batch")
        .where(F.col("source_file") != F.col("winning_file"))
        .withColumnRenamed("source_file", "replaced_file")
    )
    pairs = broadcast_if_small(pairs, settings.broadcast_row_limit)
    rows = extracts.join(pairs, "batch")
    won, lost = (F.col("source_file") == F.col(c) for c in ("winning_file", "replaced_file"))
    groups = rows.where(won | lost).groupBy("batch", "replaced_file", "winning_file", *CORRECTION_KEYS).agg(
        F.count_if(lost).alias("replaced_rows"),
        F.sum(F.when(lost, F.col("taps"))).alias("replaced_taps"),
        F.count_if(won).alias("winning_rows"),
        F.sum(F.when(won, F.col("taps"))).alias("winning_taps"),
    )
    same = (F.col("replaced_rows") == F.col("winning_rows")) & F.col("replaced_taps").eqNullSafe(F.col("winning_taps"))
    change = F.coalesce("winning_taps", F.lit(0)) - F.coalesce("replaced_taps", F.lit(0))
    return groups.where(~same).withColumn("taps_change", change)
