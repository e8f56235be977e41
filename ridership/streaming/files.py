"""The stream of delivered tap extract files that the incremental jobs take in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Raw extract rows as delivered: the extract's own columns and the file name.
RAW_TAP_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("source_file", "trafficdate", "lsoa_2011", "mode", "entryexit", "period")]
    + [StructField("n", LongType())]
)


def start_tap_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    take_in: Callable[[DataFrame, int], None],
    file_format: str = "parquet",
    schema: StructType = RAW_TAP_SCHEMA,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    recursive: bool = False,
) -> StreamingQuery:
    """Starts a stream that hands the files delivered to ``landing`` to ``take_in``, in numbered
    deliveries. ``checkpoint`` records the files taken in. After a stop the delivery that was
    under way is handed over again, with the same files and number. With ``available_now`` the
    stream stops once everything delivered so far is taken in; otherwise it keeps watching the
    folder, with ``recursive`` also the folders in it.

    CSV extracts are read with a header and ``NA`` as missing. A stream binds CSV columns
    by position, so each file's header is checked against ``schema`` and a file whose
    columns are named or ordered otherwise stops the stream instead of swapping values;
    folders of mixed layouts are read in batch by
    :func:`ridership.sources.read_tap_csv_folder`, which binds by name."""
    reader = spark.readStream.schema(schema).format(file_format).option("recursiveFileLookup", recursive)
    if file_format == "csv":
        reader = (
            reader.option("header", True)
            .option("enforceSchema", False)
            .option("nullValue", "NA")
            .option("emptyValue", "")
        )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.load(landing).writeStream
    writer = writer.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Waits until a stream has stopped, and raises its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
