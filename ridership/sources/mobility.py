"""Mobility reports: a daily index per place, as percent change of visits against a
pre-2020 baseline, one yearly report file each, stacked by column name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions.dates import parse_day
from ridership.sources.csv import CSV_NAMES, read_csv_files
from ridership.sources.files import list_files
from ridership.sources.taps import require_columns

# Suffix of every measure column in the report; short names drop it.
MEASURE_SUFFIX = "_percent_change_from_baseline"
# The six measures of the report, in file order, under their short names.
MEASURES = (
    "retail_and_recreation",
    "grocery_and_pharmacy",
    "parks",
    "transit_stations",
    "workplaces",
    "residential",
)
REQUIRED_MOBILITY_COLUMNS = ("sub_region_1", "sub_region_2", "date")
TEXT_COLUMNS = ("source_file", "country_region_code", "sub_region_1", "sub_region_2", "place_id")


def read_mobility_table(spark: SparkSession, path: str) -> DataFrame:
    """Report rows stored as a table (Parquet), both years stacked, with ``source_file``."""
    df = spark.read.parquet(path)
    require_columns(df, REQUIRED_MOBILITY_COLUMNS, f"mobility table {path}")
    return df


def read_mobility_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Report rows from one or more yearly CSV files (or a folder of them), stacked by
    column name; a column missing from one file is null on its rows. Text stays as it is;
    measures that are empty or ``NA`` become null when the reports are scanned."""
    if isinstance(paths, str):
        paths = [paths] if re.search(CSV_NAMES, paths) else list_files(spark, paths, CSV_NAMES)
    return read_csv_files(spark, paths)


def measure_columns(df: DataFrame) -> list[str]:
    """Columns whose name contains 'baseline', ignoring case, in table order."""
    return [c for c in df.columns if "baseline" in c.lower()]


def scan_mobility_reports(raw: DataFrame) -> DataFrame:
    """Every report row (repeats kept) with declared types: text columns copied unchanged
    ('' stays ''), ``day`` parsed from ``date`` (null when not a real date), and the six
    measures as doubles under their short names; a measure a file lacks is null."""
    require_columns(raw, REQUIRED_MOBILITY_COLUMNS, "mobility report")

    def opt(name: str):
        return F.col(name) if name in raw.columns else F.lit(None)

    return raw.select(
        *[opt(c).cast("string").alias(c) for c in TEXT_COLUMNS],
        parse_day(F.col("date").cast("string")).alias("day"),
        *[opt(m + MEASURE_SUFFIX).try_cast("double").alias(m) for m in MEASURES],
    )

