"""Shared pieces of the streaming jobs.

Sources are Spark file streams: each micro-batch takes whole new files, and the checkpoint
records which files were taken, so after a stop the stream resumes with the next file.

Sinks that need batch-level logic (a file's header is its own line 1) use ``foreachBatch``
and write each micro-batch into its own folder ``batch=<id>``. A batch that is replayed after
a failure overwrites its own folder instead of appending a second copy, so output is exactly
once. Readers see the union of all batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.sources.tables import write_partitioned

BATCH_COLUMN = "batch"
#: Size of the files that one micro-batch takes unless a number of files is given.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of the rows of files arriving in ``folder`` (oldest modification first).

    Every batch has a fixed cost, so it takes files by size: many small ones make few batches.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    limit = ("maxFilesPerTrigger", str(files_per_trigger)) if files_per_trigger else ("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.option(*limit).load(folder)


def batch_folder_writer(path: str, build: Callable[[DataFrame], DataFrame],
                        partition_by: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``build(batch)`` to ``<path>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out, folder = build(batch), f"{path}/{BATCH_COLUMN}={batch_id}"
        if partition_by:
            write_partitioned(out, folder, partition_by, mode="overwrite")
        else:
            out.write.mode("overwrite").parquet(folder)
    return write


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to take all files present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders written by :func:`batch_folder_writer`, with the ``batch`` column.

    Before the first batch there is no folder, which reads as no rows; any other fault is raised.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType(), True)])
    try:
        return spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
