"""Binary files in the shared folder, written and read inside tasks.

Paths are those of Spark's shared folder (``hdfs://``, ``s3://``, ``file://`` or plain) and go
through Arrow's file systems, so a task reads any byte range without fetching the whole file.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from ridership.sources.snapshots import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name of its own for one run."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def task_file(folder: str, number: int, suffix: str) -> str:
    """A file name that no other task and no other attempt of this task uses. A job keeps the
    names that its successful attempts return, so files of failed ones are never read."""
    context = TaskContext.get()
    return f"{folder}/part-{context.partitionId():05d}-{number:04d}-{context.taskAttemptId()}{suffix}"


def create(path: str) -> pa.NativeFile:
    """A new file, open for writing; its folder is made when missing."""
    system, inner = _locate(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """A file open for reading at any place."""
    system, inner = _locate(path)
    return system.open_input_file(inner)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)
