"""CSV folders read by column name.

A multi-file CSV scan binds columns by position, so two files with the same columns in a
different order would silently swap values. Files are therefore grouped by their header
(read from the first line of each file only), each layout is scanned once in parallel, and
the layouts are stacked by name; a column absent from a layout is null on its rows.
Headers are cleaned to lower-case snake_case first, so 'LSOA 2011' and 'lsoa_2011' meet.
"""

from __future__ import annotations

import csv as _csv
import io
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions.text import clean_column_names
from ridership.sources import files

SOURCE_FILE = "source_file"
# File names read from a folder: CSV in any case, compressed or not.
CSV_NAMES = r"(?i)\.csv(\.[a-z0-9]+)?$"


def parse_header(line: str, sep: str = ",") -> list[str]:
    return next(_csv.reader(io.StringIO(line), delimiter=sep), [])


# Stands for fields without any text while a file is read; no text is equal to it.
NO_VALUE = "\0"

# Header lines read at once: each read is one small request to the file system, so a
# folder of many files on an object store is bound by round trips, not bytes.
HEADER_READERS = 16


def group_by_header(spark: SparkSession, paths: Iterable[str], sep: str = ",") -> dict[tuple[str, ...], list[str]]:
    """Files keyed by their raw header, in the order given. Only the first line of each
    file is read, several files at a time."""
    paths = list(paths)
    with ThreadPoolExecutor(max_workers=min(HEADER_READERS, max(1, len(paths)))) as pool:
        headers = list(pool.map(lambda p: files.read_first_line(spark, p), paths))
    groups: dict[tuple[str, ...], list[str]] = {}
    for p, line in zip(paths, headers):
        groups.setdefault(tuple(parse_header(line, sep)), []).append(p)
    return groups


def _field(name: str, null_value: str | None) -> Column:
    text = F.coalesce(F.col(name), F.lit(""))
    return text if null_value is None else F.when(text != null_value, text)


def read_csv_files(
    spark: SparkSession,
    paths: list[str],
    required: Iterable[str] = (),
    sep: str = ",",
    null_value: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Reads CSV files with headers into one table of text columns, binding by cleaned
    column name, plus ``source_file`` (the file's name). Every value is read as text, just as
    it stands, and an empty field is ''; callers cast to declared types. Fields equal to
    ``null_value``, when given, are null. A file whose cleaned header lacks a ``required``
    column is rejected with an error naming it.

    With ``multi_line`` quoted text may hold line breaks, and a file is read by one task.
    Without it every line is a record, and large files are split among tasks."""
    if not paths:
        raise FileNotFoundError("no CSV files to read")
    required = tuple(required)
    parts = []
    for header, group in group_by_header(spark, paths, sep).items():
        names = clean_column_names(list(header))
        missing = [c for c in required if c not in names]
        if missing:
            raise ValueError(f"{group[0]} lacks required column(s) {missing}; header {list(header)}")
        df = (
            spark.read.option("header", True)
            .option("sep", sep)
            .option("nullValue", NO_VALUE)
            .option("emptyValue", "")
            .option("multiLine", multi_line)
            .option("escape", '"')
            .schema(", ".join(f"`_c{i}` string" for i in range(len(names))))
            .option("enforceSchema", True)
            .csv(group)
        )
        df = df.select(
            *[_field(f"_c{i}", null_value).alias(n) for i, n in enumerate(names)],
            F.col("_metadata.file_name").alias(SOURCE_FILE),
        )
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def read_csv_folder(spark: SparkSession, folder: str, required: Iterable[str] = (), **kw) -> DataFrame:
    """Reads every CSV file directly inside ``folder``, also those named ``.CSV`` or
    ``.csv.gz`` (see :func:`read_csv_files`)."""
    return read_csv_files(spark, files.list_files(spark, folder, CSV_NAMES), required, **kw)
