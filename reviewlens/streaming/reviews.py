"""Review files ingested and monitored as they land.

The landing folder receives delivered line files (``file_path, line_no, value, landed_at``),
each with all lines of one or more review exports; the file source takes them in modification-time order. Every
micro-batch holds whole files, so each file's header is found within its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.text import is_review_file, month_folder, utc_date
from reviewlens.operators import reviews as R
from reviewlens.schemas import CLEAN_COLUMNS, CLEAN_REVIEWS
from reviewlens.streaming.common import batch_folder_writer, file_stream, read_batches

LANDED_LINES = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])

FILE_STATS = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("snapshot_month", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("n_lines", T.LongType(), True),
    T.StructField("n_header", T.LongType(), True),
    T.StructField("n_valid", T.LongType(), True),
    T.StructField("n_quarantined", T.LongType(), True),
    T.StructField("late", T.BooleanType(), True),
])

LATE_DAYS = 60


# ------------------------------------------------------------------ clean-table ingestion

def start_review_ingest(spark: SparkSession, landing: str, clean_path: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the clean rows of every newly landed review file, each file exactly once.

    Rows go to ``<clean_path>/batch=<id>/location=<loc>``; a restarted stream resumes after
    the last committed batch, and a replayed batch rewrites only its own folder.
    """
    stream = file_stream(spark, landing, LANDED_LINES, files_per_trigger)
    writer = batch_folder_writer(clean_path, R.clean_reviews, "location")
    return (stream.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_ingested_reviews(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table written by :func:`start_review_ingest`, with its declared columns."""
    stored = T.StructType([*CLEAN_REVIEWS.fields, T.StructField("location_text", T.StringType())])
    return read_batches(spark, clean_path, stored).withColumn("location", F.col("location_text")).select(*CLEAN_COLUMNS)


# ------------------------------------------------------------------ per-file monitoring

def file_stats(lines: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per review file: naive-parse counts, landing time and whether it landed late.

    A file is late when it landed more than ``late_days`` days after the end of the month
    named by its folder (UTC).
    """
    report = R.quarantine_report(lines)
    meta = (R.review_file_lines(lines).groupBy("file_path")
            .agg(F.max("landed_at").alias("landed_at")))
    month = month_folder(F.col("file_path"))
    month_end = F.add_months(F.try_to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd"), 1)
    deadline_us = (F.unix_date(F.date_add(month_end, late_days)).cast("long") * F.lit(86_400_000_000))
    late = F.coalesce(F.unix_micros("landed_at") > deadline_us, F.lit(False))
    return (report.join(meta, "file_path")
            .select("file_path", "location", month.alias("snapshot_month"), "landed_at",
                    "n_lines", "n_header", "n_valid", "n_quarantined", late.alias("late")))


def start_file_monitor(spark: SparkSession, landing: str, stats_path: str, late_path: str,
                       checkpoint: str, files_per_trigger: int | None = None,
                       late_days: int = LATE_DAYS) -> StreamingQuery:
    """Record counts of every landed review file; late files also go to a side table."""
    stream = file_stream(spark, landing, LANDED_LINES, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        stats = file_stats(batch.where(is_review_file(F.col("file_path"))), late_days).persist()
        try:
            stats.write.mode("overwrite").parquet(f"{stats_path}/batch={batch_id}")
            (stats.where("late").select("file_path", "landed_at")
             .write.mode("overwrite").parquet(f"{late_path}/batch={batch_id}"))
        finally:
            stats.unpersist()

    return (stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def snapshot_counts(spark: SparkSession, stats_path: str) -> DataFrame:
    """Per (location, snapshot_month) of on-time files: files, valid and quarantined rows."""
    stats = read_batches(spark, stats_path, FILE_STATS).where(~F.col("late"))
    return stats.groupBy("location", "snapshot_month").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_valid").alias("n_valid"),
        F.sum("n_quarantined").alias("n_quarantined"))


def late_files(spark: SparkSession, late_path: str) -> DataFrame:
    schema = T.StructType([T.StructField("file_path", T.StringType()),
                           T.StructField("landed_at", T.TimestampType())])
    return read_batches(spark, late_path, schema).select("file_path", "landed_at")


def ingest_health(spark: SparkSession, stats_path: str) -> DataFrame:
    """Per UTC landing day: files, lines, quarantined rows and their share of body lines."""
    stats = read_batches(spark, stats_path, FILE_STATS)
    g = stats.groupBy(utc_date(F.col("landed_at")).alias("landed_day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_quarantined").alias("n_quarantined"),
        F.sum(F.col("n_lines") - F.col("n_header")).alias("_body"))
    share = F.when(F.col("_body") != 0, F.col("n_quarantined") / F.col("_body"))
    return g.select("landed_day", "n_files", "n_lines", "n_quarantined",
                    share.cast("double").alias("quarantine_share"))

