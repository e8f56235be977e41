"""Tap extracts: one row per line of a weekly extract file (day, zone, mode, direction,
time band, count), with the name of the file it came from.

Raw rows carry the extract's own column names (``trafficdate``, ``lsoa_2011``, ``mode``,
``entryexit``, ``period``, ``n``) and ``source_file``. :func:`scan_tap_extracts` gives them
declared types and the study's names, and parses the travel day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ridership.functions.dates import parse_day
from ridership.functions.text import batch_of
from ridership.sources.csv import read_csv_folder
from ridership.sources.files import parquet_files_without

# Columns an extract must have; a file without one of them is rejected.
REQUIRED_TAP_COLUMNS = ("trafficdate", "lsoa_2011", "mode", "entryexit", "n")
# Columns used when present; null when a file lacks them.
OPTIONAL_TAP_COLUMNS = ("period",)


def require_columns(df: DataFrame, required: tuple[str, ...], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; has {df.columns}")


def read_tap_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw extract rows stored as a table (Parquet) with a ``source_file`` column. A table of which
    any file lacks a required column is rejected: Spark would read that file's counts as missing."""
    df = spark.read.parquet(path)
    required = ("source_file",) + REQUIRED_TAP_COLUMNS
    parts = df.inputFiles()
    if len(parts) > 1:
        in_files = tuple(c for c in required if f"/{c}=" not in parts[0])  # a folder's name can hold a column
        for part, missing in parquet_files_without(spark, parts, in_files).items():
            raise ValueError(f"tap extract {part} lacks required column(s) {missing}")
    require_columns(df, required, f"tap table {path}")
    return df


def read_tap_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Raw extract rows from a folder of CSV extract files, bound by column name; each
    row's ``source_file`` is its file's name. Extracts write ``NA`` for a missing value and hold
    one record a line, so a large file is split among tasks."""
    return read_csv_folder(spark, folder, REQUIRED_TAP_COLUMNS, null_value="NA", multi_line=False)


def scan_tap_extracts(raw: DataFrame) -> DataFrame:
    """Every extract row from every file (resends included, repeats kept) with declared
    types: batch (first 10 characters of the file name), the original ``trafficdate`` text,
    the parsed ``day`` (null when it is not a real calendar date), and zone, mode,
    direction, time band and taps copied unchanged. Extra input columns are ignored."""
    require_columns(raw, ("source_file",) + REQUIRED_TAP_COLUMNS, "tap extract")

    def opt(name: str):
        return F.col(name) if name in raw.columns else F.lit(None)

    return raw.select(
        F.col("source_file").cast("string").alias("source_file"),
        batch_of("source_file").alias("batch"),
        F.col("trafficdate").cast("string").alias("trafficdate"),
        parse_day("trafficdate").alias("day"),
        F.col("lsoa_2011").cast("string").alias("zone"),
        F.col("mode").cast("string").alias("mode"),
        F.col("entryexit").cast("string").alias("direction"),
        opt("period").cast("string").alias("time_band"),
        (F.col("n").cast("bigint") if isinstance(raw.schema["n"].dataType, IntegralType) else whole_number("n")).alias("taps"),
    )


def whole_number(name: str) -> Column:
    """A count as a whole number: ``5`` and ``5.0`` alike; null for any other text."""
    text = F.col(name).cast("string")
    plain = F.regexp_replace(F.trim(text), r"\.0*$", "")
    return plain.try_cast("bigint")


def unreadable_counts(raw: DataFrame) -> DataFrame:
    """(source_file, n, rows): counts that are neither missing nor a whole number, which the
    scan turns into nulls."""
    bad = F.col("n").isNotNull() & (F.trim(F.col("n").cast("string")) != "") & whole_number("n").isNull()
    return raw.where(bad).groupBy("source_file", "n").agg(F.count(F.lit(1)).alias("rows"))
