"""A Spark session configured for the study's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session settings the jobs rely on: adaptive execution (coalescing small shuffles,
# splitting a hot zone's join partition), UTC day arithmetic, no web UI, and one open
# file per month in each writing task (without the planned per-task sort on the partition
# column), so the month-partitioned snapshot is written without sorting its rows. A task
# reading weekly extracts holds one or two months, so it keeps few files open.
STUDY_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    "spark.sql.optimizer.plannedWrite.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ridership", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`STUDY_CONF` plus ``conf``; ``master`` only when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**STUDY_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
