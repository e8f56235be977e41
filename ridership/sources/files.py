"""File-system helpers over the Hadoop FileSystem of the session, so the same code lists,
probes and marks files on a local disk, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def list_files(spark: SparkSession, folder: str, pattern: str = "") -> list[str]:
    """Full paths of the plain files directly inside ``folder`` whose names contain a match
    of ``pattern``, sorted by name. Hidden files (leading '.' or '_') are skipped."""
    fs, p = _fs_and_path(spark, folder)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith((".", "_")) and re.search(pattern, name):
            out.append(st.getPath().toString())
    return sorted(out)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def read_first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file (its CSV header), compressed or not; the rest of the file
    is not read."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs_and_path(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(p)
    stream = fs.open(p) if codec is None else codec.createInputStream(fs.open(p))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return (line or "").lstrip("﻿").rstrip("\r")


def fingerprint(spark: SparkSession, path: str) -> str:
    """A value that changes when a file under ``path`` is added, removed or rewritten. Only
    names, sizes and modification times are read, never contents."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "{}-{}".format(*found.agg(F.count("*"), F.sum(mark)).first())


def create_marker(spark: SparkSession, path: str) -> None:
    """Creates an empty file; fails if it already exists. Creation is atomic on the
    supported file systems, which makes the marker a commit record."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, False).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def parquet_files_without(spark: SparkSession, paths: list[str], required: tuple[str, ...]) -> dict[str, list[str]]:
    """The Parquet files that lack a required column, each with the columns it lacks. Tasks read
    the files' footers; files of a store that only Spark can open are looked at one by one."""

    def lacking(names: list[str]) -> list[str]:
        known = {name.lower() for name in names}
        return [c for c in required if c.lower() not in known]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                try:
                    system, inner = pa.fs.FileSystem.from_uri(path)
                    found.append(lacking(pq.read_schema(inner, filesystem=system).names))
                except pa.ArrowInvalid:  # an unknown kind of store
                    found.append(None)
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["path", "lacks"])

    listed = spark.createDataFrame([(path,) for path in paths], "path string")
    rows = listed.repartition(min(len(paths), 1000)).mapInArrow(look, "path string, lacks array<string>")
    rows = rows.where("lacks is null or size(lacks) > 0").collect()
    found = {path: lacking(spark.read.parquet(path).columns) if lacks is None else lacks for path, lacks in rows}
    return {path: lacks for path, lacks in found.items() if lacks}


def list_tree(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of all files and folders below ``folder``, each folder before what it holds."""
    fs, p = _fs_and_path(spark, folder)
    found = []
    for entry in fs.listStatus(p):
        path = entry.getPath().toString()
        found.append(path)
        if entry.isDirectory():
            found += list_tree(spark, path)
    return found


def delete_file(spark: SparkSession, path: str) -> None:
    """Deletes one file; nothing happens when it is gone already."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, False)


def delete_tree(spark: SparkSession, folder: str, paths: list[str]) -> None:
    """Deletes the listed files and folders of ``folder``, as :func:`list_tree` gives them, and
    the folder itself. Other files stay, with the folders that hold them."""
    for path in [*reversed(paths), folder]:
        fs, p = _fs_and_path(spark, path)
        if fs.exists(p) and not (fs.getFileStatus(p).isDirectory() and len(fs.listStatus(p))):
            fs.delete(p, False)
