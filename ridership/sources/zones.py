"""Zone lookup: small-area zone to local authority, one row per zone as published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.sources.csv import read_csv_files
from ridership.sources.taps import require_columns

REQUIRED_ZONE_COLUMNS = ("lsoa11cd", "lad19nm")
# Columns of the published file; one that lacks any of them is rejected.
PUBLISHED_ZONE_COLUMNS = ("fid", "lsoa11cd", "lsoa11nm", "lad19cd", "lad19nm")
ZONE_COLUMNS = ("fid", "zone", "zone_name", "area_code", "area")


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """The lookup stored as a table (Parquet) with its published column names."""
    df = spark.read.parquet(path)
    require_columns(df, REQUIRED_ZONE_COLUMNS, f"zone lookup {path}")
    return df


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The lookup as a published CSV file (headers such as FID, LSOA11CD, LAD19NM). Text stays
    as it is: empty fields, line breaks and the text ``NA`` included."""
    return read_csv_files(spark, [path], PUBLISHED_ZONE_COLUMNS).drop("source_file")


def scan_zone_lookup(raw: DataFrame) -> DataFrame:
    """Every lookup row with the declared schema: fid, zone (lsoa11cd), zone_name
    (lsoa11nm), area_code (lad19cd) and area (lad19nm). Nothing is trimmed or case-folded;
    repeated rows stay."""
    require_columns(raw, REQUIRED_ZONE_COLUMNS, "zone lookup")

    def opt(name: str):
        return F.col(name) if name in raw.columns else F.lit(None)

    return raw.select(
        opt("fid").try_cast("bigint").alias("fid"),
        F.col("lsoa11cd").cast("string").alias("zone"),
        opt("lsoa11nm").cast("string").alias("zone_name"),
        opt("lad19cd").cast("string").alias("area_code"),
        F.col("lad19nm").cast("string").alias("area"),
    )
