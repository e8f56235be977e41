"""Calendar spine: every day of a span, generated on the executors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def calendar_spine(spark: SparkSession, first_day: dt.date, last_day: dt.date, copies: int = 1) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day`` inclusive (``copies`` rows per
    day when asked for), as column ``day``."""
    n_days = (last_day - first_day).days + 1
    days = spark.range(n_days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    if copies > 1:
        days = days.select(F.explode(F.array_repeat("day", copies)).alias("day"))
    return days
