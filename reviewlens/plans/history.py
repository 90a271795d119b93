"""Jobs over the quoted parse: keyed review table, snapshot history and review statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import month_folder
from reviewlens.operators import quoted as Q
from reviewlens.operators import reviews as R
from reviewlens.operators import snapshots as S
from reviewlens.operators import versions as V
from reviewlens.operators import words as W
from reviewlens.session import store, work_dir
from reviewlens.sources import tables


def snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """The quoted parse with snapshot month and landing time, for jobs that read it once."""
    return Q.parse_reviews_quoted(tables.review_lines(spark, root), with_snapshot=True)


def quoted_rows(spark: SparkSession, root: str) -> DataFrame:
    """:func:`snapshot_rows`, stored for jobs that read them several times."""
    return store(snapshot_rows(spark, root))


def parse_reviews_quoted(spark: SparkSession, root: str) -> DataFrame:
    return Q.parse_reviews_quoted(tables.review_lines(spark, root))


def quarantined_quoted_records(spark: SparkSession, root: str) -> DataFrame:
    return Q.quarantined_records(tables.review_lines(spark, root))


def latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each review; the parsed rows are read once and not stored."""
    return S.latest_reviews(snapshot_rows(spark, root))


def latest_lengths(spark: SparkSession, root: str) -> DataFrame:
    """:func:`latest` with the measures of each comment instead of its text."""
    return S.latest_reviews(S.comment_lengths(snapshot_rows(spark, root)), ("length", "empty"))


def upsert_latest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The keyed review table after merging the newest snapshot month into it.

    The table holding every earlier snapshot is built in one aggregation and stored; the
    newest month's snapshot files are then merged into it with
    :func:`reviewlens.operators.snapshots.merge_snapshot` (changed reviews updated, new ones
    inserted), as the scheduled job does when a snapshot lands. The stored result equals
    merging every snapshot in month order. Each of the two steps parses its own files only.
    """
    parsed = snapshot_rows(spark, root)
    files = R.review_file_lines(tables.review_lines(spark, root))
    newest = files.agg(F.max(month_folder(F.col("file_path"))).alias("m")).first()["m"]
    table_path = work_dir(spark, "review_table")
    older = parsed.where(F.col("snapshot_month") < newest) if newest else parsed
    S.keyed_review_table(older).write.mode("overwrite").parquet(f"{table_path}/base")
    table = spark.read.parquet(f"{table_path}/base")
    if newest is not None:
        merged = S.merge_snapshot(table, parsed.where(F.col("snapshot_month") == newest))
        merged.write.mode("overwrite").parquet(f"{table_path}/merged")
        table = spark.read.parquet(f"{table_path}/merged")
    return table.select(*S.LATEST_COLUMNS)


def listing_review_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.listing_review_stats(latest(spark, root))


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    return S.reviewer_activity(latest(spark, root))


def review_volume_by_month(spark: SparkSession, root: str) -> DataFrame:
    return S.review_volume_by_month(latest(spark, root))


def comment_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.comment_length_stats(latest_lengths(spark, root))


def snapshot_deltas(spark: SparkSession, root: str) -> DataFrame:
    lines = tables.review_lines(spark, root)
    return S.snapshot_deltas(S.snapshot_files(lines), snapshot_rows(spark, root))


def removed_reviews(spark: SparkSession, root: str) -> DataFrame:
    lines = tables.review_lines(spark, root)
    return S.removed_reviews(S.snapshot_files(lines), snapshot_rows(spark, root))


def review_changes(spark: SparkSession, root: str) -> DataFrame:
    return S.review_changes(snapshot_rows(spark, root))


def load_snapshots(spark: SparkSession, path: str, landing: DataFrame, reviews: DataFrame) -> None:
    """Fit landed snapshots into the history stored at ``path``, rewriting only their locations.

    A run that was interrupted can be repeated: the same snapshots replace themselves.
    """
    known = spark.createDataFrame([], V.RUNS)
    if tables.exists(spark, path):
        known = (tables.read_partitioned(spark, path, known.schema, "location")
                 .join(landing.select("location").distinct(), "location", "left_semi"))
    fitted = store(V.fit_snapshots(known, landing, reviews), "review-runs")  # the table can't be read while it is replaced
    tables.write_partitioned(fitted, path, "location", mode="overwrite", only_touched=True)


def review_history(spark: SparkSession, root: str) -> DataFrame:
    """Store every version of each review with the snapshots that showed it, and return the history.

    Snapshots that landed in order are loaded first, then those that landed after a newer one.
    """
    landed, parsed = store(V.landed_snapshots(tables.review_lines(spark, root))), quoted_rows(spark, root)
    path = work_dir(spark, "review-history")
    for landing in (landed.where("not late"), landed.where("late")):
        load_snapshots(spark, path, landing, parsed)
    return tables.read_partitioned(spark, path, spark.createDataFrame([], V.RUNS).schema, "location").where("review_id is not null")


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_distinct_by(snapshot_rows(spark, root), "location", "reviewer_id", "est_reviewers")


def approx_distinct_listings_by_month(spark: SparkSession, root: str) -> DataFrame:
    lines = R.review_file_lines(tables.review_lines(spark, root))
    parsed = R.parse_review_lines(R.drop_header_lines(lines.select("file_path", "line_no", "value")))
    rows = parsed.withColumn("snapshot_month", F.element_at(F.split("file_path", "/"), -2))
    return S.approx_distinct_by(rows, "snapshot_month", "listing_id", "est_listings")


def approx_comment_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_comment_length_quantiles(latest_lengths(spark, root))


def top_words_normalised(spark: SparkSession, root: str) -> DataFrame:
    rows = quoted_rows(spark, root)
    areas = (rows.where(F.col("listing_id").isNotNull()).groupBy("listing_id")
             .agg(F.min("location").alias("area")))
    return W.top_words_normalised(rows, areas)


def reviewer_listing_components(spark: SparkSession, root: str) -> DataFrame:
    from reviewlens.operators.graph import connected_listings
    rows = latest(spark, root).where(F.col("listing_id").isNotNull() & F.col("reviewer_id").isNotNull())
    return connected_listings(rows.select("reviewer_id", "listing_id"))


def word_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    from reviewlens.operators.cooccurrence import word_cooccurrence as pairs
    return pairs(latest(spark, root))


def similar_listings(spark: SparkSession, root: str) -> DataFrame:
    from reviewlens.operators.similarity import similar_listings as exact
    from reviewlens.plans.reviews import word_counts
    return exact(store(word_counts(spark, root)))


def similar_listings_approx(spark: SparkSession, root: str) -> DataFrame:
    from reviewlens.operators.similarity import similar_listings_approx as approx
    from reviewlens.plans.reviews import word_counts
    return approx(store(word_counts(spark, root)))


def listing_topics(spark: SparkSession, root: str) -> DataFrame:
    from reviewlens.operators.models import listing_topics as topics
    from reviewlens.plans.reviews import word_counts
    return topics(word_counts(spark, root))


def listing_clusters(spark: SparkSession, root: str) -> DataFrame:
    from reviewlens.operators.models import listing_clusters as clusters
    from reviewlens.plans.reviews import word_counts
    return clusters(word_counts(spark, root))


def word_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Word2Vec over each review's lower-cased Unicode words (one sentence per review)."""
    from reviewlens.functions.text import unicode_words
    from reviewlens.operators.models import word_embeddings as embed
    sentences = latest(spark, root).select(unicode_words(F.col("comments")).alias("words"))
    return embed(sentences.where(F.size("words") > 0))
