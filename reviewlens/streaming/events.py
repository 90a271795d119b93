"""Trade and quote files ingested and aggregated as they arrive.

* :func:`start_event_ingest` appends every delivered line, parsed, to the event table with
  Spark's Parquet file sink, whose commit log makes the output exactly once.
* :func:`start_event_counts` stores the distinct timely events of every micro-batch, and
  :func:`read_event_counts` counts them per symbol and minute of event time.
* :func:`start_latest_trades` stores each micro-batch's newest delivery of every trade, and
  :func:`rolling_volume` aggregates the newest of all into sliding windows.

Deliveries that arrive more than ``late_minutes`` after their event are dropped. No other rule
drops an event: the stored batches are the state, so files may be picked up in any order and days
apart, and a delivery repeated in a later batch still counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.text import parse_utc_timestamp
from reviewlens.operators import events as EV
from reviewlens.operators.market import as_decimal, as_integer
from reviewlens.schemas import EVENTS
from reviewlens.streaming.common import batch_folder_writer, file_stream, read_batches

DELIVERED_LINES = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("value", T.StringType(), True),
])
LATE_MINUTES = 10


def event_streams(spark: SparkSession, csv_landing: str, json_landing: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Parsed event rows (with file_path and line_no) of both delivery forms, as one stream."""
    csv = file_stream(spark, csv_landing, DELIVERED_LINES, files_per_trigger)
    js = file_stream(spark, json_landing, DELIVERED_LINES, files_per_trigger)
    return EV.events_from_lines(csv, js)


def start_event_ingest(spark: SparkSession, csv_landing: str, json_landing: str, table: str,
                       checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each delivered line once to the event table, partitioned by record class."""
    rows = event_streams(spark, csv_landing, json_landing, files_per_trigger).select(*EVENTS.fieldNames())
    return (rows.writeStream.format("parquet").option("path", table)
            .option("checkpointLocation", checkpoint).partitionBy("partition")
            .trigger(availableNow=True).start())


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(EVENTS).parquet(table).select(*EVENTS.fieldNames())


def timely_events(rows: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Trades and quotes whose times parse and that arrived within ``late_minutes``."""
    ev = (rows.where(F.col("partition").isin("T", "Q"))
          .withColumn("ts", parse_utc_timestamp(F.col("event_tm")))
          .withColumn("arrival", parse_utc_timestamp(F.col("arrival_tm"))))
    limit_us = late_minutes * 60 * 1_000_000
    return ev.where(F.col("ts").isNotNull() & F.col("arrival").isNotNull()
                    & (F.unix_micros("arrival") - F.unix_micros("ts") <= F.lit(limit_us)))


EVENT_TIMES = T.StructType([T.StructField(c, T.StringType()) for c in EV.EVENT_KEY]
                           + [T.StructField("ts", T.TimestampType())])


def start_event_counts(spark: SparkSession, csv_landing: str, json_landing: str, out: str,
                       checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Store each micro-batch's distinct timely trades and quotes under ``out``."""
    events = timely_events(event_streams(spark, csv_landing, json_landing, files_per_trigger))

    def build(batch: DataFrame) -> DataFrame:
        return batch.select(*EVENT_TIMES.fieldNames()).distinct()

    return (events.writeStream.foreachBatch(batch_folder_writer(out, build))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_event_counts(spark: SparkSession, out: str) -> DataFrame:
    """Distinct trades and quotes per (one-minute event-time window, symbol) stored so far."""
    events = read_batches(spark, out, EVENT_TIMES).select(*EVENT_TIMES.fieldNames()).distinct()
    counts = (events.groupBy(F.window("ts", "1 minute").alias("w"), "symbol")
              .agg(F.count(F.when(F.col("rec_type") == "T", 1)).alias("n_trades"),
                   F.count(F.when(F.col("rec_type") == "Q", 1)).alias("n_quotes")))
    return counts.select(F.col("w.start").alias("window_start"), "symbol", "n_trades", "n_quotes")


TRADE_VERSIONS = T.StructType(EVENT_TIMES.fields + [
    T.StructField("arrival", T.TimestampType()), T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType())])


def _newest(trades: DataFrame) -> DataFrame:
    """Per trade the delivery with the greatest arrival time, ties by price and size."""
    newest = trades.groupBy(*EVENT_TIMES.fieldNames()).agg(F.max(F.struct("arrival", "price", "size")).alias("_v"))
    return newest.select(*EVENT_TIMES.fieldNames(), "_v.*")


def start_latest_trades(spark: SparkSession, csv_landing: str, json_landing: str, out: str,
                        checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Store each micro-batch's newest timely delivery of every trade under ``out``."""
    events = timely_events(event_streams(spark, csv_landing, json_landing, files_per_trigger))
    trades = (events.where(F.col("rec_type") == "T")
              .withColumn("price", as_decimal(F.col("trade_pr")))
              .withColumn("size", as_integer(F.col("bid_size")))
              .where(F.col("price").isNotNull() & F.col("size").isNotNull()))
    return (trades.writeStream.foreachBatch(batch_folder_writer(out, _newest))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def rolling_volume(spark: SparkSession, out: str, minutes: int = 5) -> DataFrame:
    """Per (window start at every whole minute, symbol): trades, volume and VWAP over
    ``minutes``-long windows of event time, from the newest version of each trade."""
    trades = _newest(read_batches(spark, out, TRADE_VERSIONS))
    w = F.window("ts", f"{minutes} minutes", "1 minute")
    g = trades.groupBy(w.alias("w"), "symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("size").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("_notional"))
    vwap: Column = F.when(F.col("volume") != 0, F.col("_notional") / F.col("volume"))
    return g.select(F.col("w.start").alias("window_start"), "symbol", "n_trades", "volume",
                    vwap.alias("vwap"))

