"""Helpers shared by the text operators: columns computed per Arrow batch, and tables
written to the folder that all executors share."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridership.sources.snapshots import shared_dir

PART_BYTES = 4 << 20

_kept: list[Any] = []
_user: str | None = None


def kept_by_worker(load: Callable[[str], Any]) -> Callable[[str], Any]:
    """``load`` with its results kept for later tasks of the same operator."""
    cached = lru_cache(maxsize=2)(load)
    _kept.append(cached)
    return cached


def make_room(user: str) -> None:
    """Python workers outlive their tasks. When another operator's task comes to one, what the
    operator before kept is dropped and freed memory goes back to the system."""
    global _user
    if user == _user:
        return
    _user = user
    for cached in _kept:
        cached.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def add_columns(df: DataFrame, new: Mapping[str, T.DataType], compute: Callable[[pa.RecordBatch], Mapping[str, Any]]) -> DataFrame:
    """``df`` with the columns that ``compute`` returns for each Arrow batch.

    A column of ``df`` whose name clashes with a new one (in any case) is replaced. Rows keep
    their order within a partition; no shuffle takes place. A batch is computed in parts of
    about ``PART_BYTES``, which bounds a task's memory.
    """
    taken = {name.lower() for name in new}
    kept = [i for i, field in enumerate(df.schema.fields) if field.name.lower() not in taken]
    names = [df.schema.fields[i].name for i in kept] + list(new)
    schema = T.StructType([df.schema.fields[i] for i in kept] + [T.StructField(name, kind) for name, kind in new.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(compute.__module__)
        for whole in batches:
            for batch in in_parts(whole):
                made = compute(batch)
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [made[name] for name in new], names=names)

    return df.mapInArrow(run, schema)


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of equal numbers of rows and about ``PART_BYTES``."""
    rows = max(1, batch.num_rows // (1 + batch.nbytes // PART_BYTES))
    for first in range(0, max(1, batch.num_rows), rows):
        yield batch.slice(first, rows)


def keeping_columns(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` keeps, with all columns of ``docs`` as they were.

    ``choose`` gets the text in a column ``text``, beside the others under names of their own,
    so a column that it adds never replaces one of the table's.
    """
    names = [f"_own_{i}" for i in range(len(docs.columns))]
    text = [name.lower() for name in docs.columns].index("text")
    return choose(docs.toDF(*names).withColumn("text", F.col(names[text]))).select(*names).toDF(*docs.columns)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts; null ones are empty."""
    return [text or "" for text in batch.column(batch.schema.get_field_index(column)).to_pylist()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later stages then read the table and a lost executor never makes them repeat the work
    before it. Each call writes a folder of its own.
    """
    return passing(df, name)[0]


def passing(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """As ``stored``, with a function that removes the table's folder once no later step needs it."""
    spark: SparkSession = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)

    def remove() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


def fold(id_column: str, folds: int) -> Any:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0)).cast("int")


def broadcast_if_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``df`` marked for broadcasting when it has at most ``rows`` rows; a larger one is left to
    a shuffle join. For narrow tables: ids and hashes."""
    return F.broadcast(df) if df.count() <= rows else df
