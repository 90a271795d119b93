"""Parquet tables: the raw line tables in a tables folder, and the partitioned outputs.

Every reader selects only the columns a job needs, so Parquet column pruning applies, and
filters written as column expressions reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spread(df: DataFrame) -> DataFrame:
    """Give per-row work all cores when a scan arrives in fewer splits than there are cores.

    A small table stored as one row group is scanned by one task, and every parse before the
    first shuffle would then run on one core. The extra shuffle pays only where it brings several
    times as many tasks, so any other input is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the schema stored in its footer."""
    return spread(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


def review_lines(spark: SparkSession, root: str) -> DataFrame:
    """Physical lines of landed review files: file_path, line_no, value, landed_at."""
    return read_table(spark, root, "review_lines").select(
        "file_path", "line_no", "value", "landed_at")


def market_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_csv_lines").select("file_path", "line_no", "value")


def market_json_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_json_lines").select("file_path", "line_no", "value")


def index_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_pages").select("page_id", "url", "fetched_at", "html")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files").select("path", "length", "modification_time")


def guest_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "guest_reviews").select("review_id", "listing_id", "location", "date", "comments")


def write_partitioned(df: DataFrame, path: str, column: str, mode: str = "append", only_touched: bool = False) -> None:
    """Write Parquet split into ``column=value`` folders; when overwriting with ``only_touched``, folders
    without new rows stay.

    The value also stays in the files as ``<column>_text``, because a folder name cannot tell an
    empty text from NULL. The rebalance hint clusters rows by the partition column so each task writes few files
    per folder, and lets AQE split a hot value (one location holding a third of the rows)
    over several tasks instead of funnelling it through one writer.
    """
    (df.withColumn(f"{column}_text", F.col(column)).hint("rebalance", column).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic" if only_touched else "static").partitionBy(column).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    """Read a table that :func:`write_partitioned` split by the text ``column``, as declared."""
    stored = T.StructType([*schema.fields, T.StructField(f"{column}_text", T.StringType())])
    rows = spark.read.schema(stored).parquet(path)
    return rows.withColumn(column, F.col(f"{column}_text")).select(*schema.fieldNames())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been stored at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True
