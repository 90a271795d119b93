"""Declared schemas of the stored tables."""

from pyspark.sql import types as T

# Clean reviews: five nullable strings, stored as Parquet partitioned by location.
CLEAN_REVIEWS = T.StructType([
    T.StructField("location", T.StringType(), True),
    T.StructField("listing_id", T.StringType(), True),
    T.StructField("date", T.StringType(), True),
    T.StructField("reviewer_name", T.StringType(), True),
    T.StructField("comments", T.StringType(), True),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_REVIEWS.fields]

# Word summary, stored partitioned by area.
WORD_SUMMARY = T.StructType([
    T.StructField("listing_id", T.StringType(), True),
    T.StructField("area", T.StringType(), True),
    T.StructField("most_frequent_used_words", T.StringType(), True),
])

# Market events: thirteen nullable strings, stored partitioned by record class.
EVENT_COLUMNS = [
    "trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm",
    "trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size", "partition",
]
EVENTS = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])

# Physical lines of delivered files.
LINES = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("value", T.StringType(), True),
])
