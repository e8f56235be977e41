"""Stored tables with atomic replacement.

A stored table is a folder. Each write goes to a new version folder under ``data/``; only
after the write job has finished is an empty marker named after the version created under
``_commits/``. Readers take the greatest committed version. So a rerun replaces the table
as a whole, and a write that stops half way leaves the previous version in force: readers
never see a mix. Old versions are left in place for readers still using them; pruning them
is a retention decision for whoever owns the folder.

The shared folder comes from the session: ``spark.checkpoint.dir`` (a cluster-wide folder)
or the context's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridership.sources import files

COMMITS = "_commits"
DATA = "data"

# Partitions that a writing task keeps open at once. If its rows belong to more, it sorts the rest.
# Each takes up to three megabytes of memory besides its rows.
OPEN_PARTITIONS = 64


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Raises when neither is set."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return d.rstrip("/")


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of the stored table ``name`` under ``root`` (default: the shared folder)."""
    return f"{(root or shared_dir(spark)).rstrip('/')}/ridership/{name}"


def _new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    names = files.list_names(spark, f"{path}/{COMMITS}")
    return names[-1] if names else None


@contextmanager
def unsorted_partitions(spark: SparkSession, most: int = OPEN_PARTITIONS) -> Iterator[None]:
    """Tables written within it are not sorted by partition first, which would spill most rows of
    a large task to disk. A task keeps a file open for each partition instead, up to ``most``;
    together these buffer no more than the task's own rows."""
    settings = {
        "spark.sql.optimizer.plannedWrite.enabled": "false",
        "spark.sql.maxConcurrentOutputFileWriters": str(most),
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    max_records_per_file: int = 5_000_000,
) -> str:
    """Writes ``df`` as a new version of the table at ``path`` and commits it. Returns the
    committed version. Partition columns keep each task writing only its own slice, so no
    shuffle is added for the write."""
    spark = df.sparkSession
    version = _new_version()
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_partitions(spark):
        writer.parquet(f"{path}/{DATA}/{version}")
    files.create_marker(spark, f"{path}/{COMMITS}/{version}")
    return version


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None, version: str | None = None
) -> DataFrame:
    """Reads one committed version of the table at ``path``, by default the latest. With
    ``schema``, partition values are read with the declared types."""
    version = version or latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{path}/{DATA}/{version}")


def store(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Writes ``df`` as the new version of the table at ``path`` and returns the stored copy,
    read back with the same schema, whatever other runs commit meanwhile. Reading back cuts the lineage: later jobs start from
    the stored files, not from the sources."""
    schema = df.schema
    version = write_table(df, path, partition_by)
    stored = read_table(df.sparkSession, path, schema, version)
    return stored.select(*[c for c in schema.names])
