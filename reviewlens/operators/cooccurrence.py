"""Word pairs used together in single reviews, per location.

Counting every pair of words of every review grows with the square of review length. The top
pairs are found exactly with far fewer pairs: a pair's count is at most the number of reviews
that contain its rarer word. A probe first counts pairs among each location's most common words
only; the k-th largest of those counts, T, is a lower bound for the k-th largest count overall.
Any pair that can reach the top k therefore joins two words each contained in at least T
reviews, so only pairs of such words are generated and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import DEFAULT_STOP_WORDS, normalised_words


def _pair_counts(flat: DataFrame, allowed: DataFrame) -> DataFrame:
    kept = flat.join(allowed, ["location", "word"])
    per_review = (kept.groupBy("location", "review_id")
                  .agg(F.array_sort(F.collect_list("word")).alias("ws")))
    # Each word meets those after it, so no row ever holds all pairs of a long review.
    return (per_review.select("location", "ws", F.posexplode("ws").alias("_i", "word_a"))
            .select("location", "word_a", F.explode(F.slice("ws", F.col("_i") + 2, F.size("ws"))).alias("word_b"))
            .groupBy("location", "word_a", "word_b")
            .agg(F.count(F.lit(1)).alias("n_reviews")))


def word_cooccurrence(reviews: DataFrame, top: int = 20, probe_words: int = 40,
                      stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    """Per location, the ``top`` word pairs contained in the most reviews (exact).

    ``reviews`` needs location, review_id and comments, one row per review.
    """
    flat = (reviews.select("location", "review_id",
                           F.explode(F.array_distinct(normalised_words(F.col("comments"), stop_words))).alias("word")))
    doc_freq = flat.groupBy("location", "word").agg(F.count(F.lit(1)).alias("df"))
    by_df = Window.partitionBy("location").orderBy(F.desc("df"), "word")
    probe = doc_freq.withColumn("_r", F.row_number().over(by_df)).where(F.col("_r") <= probe_words)
    probe_counts = _pair_counts(flat, probe.select("location", "word"))
    by_count = Window.partitionBy("location").orderBy(F.desc("n_reviews"), "word_a", "word_b")
    kth = (probe_counts.withColumn("_r", F.row_number().over(by_count)).where(F.col("_r") <= top)
           .groupBy("location").agg(F.count(F.lit(1)).alias("_m"), F.min("n_reviews").alias("_t")))
    # With fewer than `top` probe pairs there is no useful bound: keep every word.
    bound = kth.select("location", F.when(F.col("_m") >= top, F.col("_t")).otherwise(F.lit(1)).alias("_t"))
    allowed = (doc_freq.join(bound, "location", "left")
               .where(F.col("df") >= F.coalesce(F.col("_t"), F.lit(1))).select("location", "word"))
    counts = _pair_counts(flat, allowed)
    ranked = counts.withColumn("_r", F.row_number().over(by_count)).where(F.col("_r") <= top)
    return ranked.select("location", "word_a", "word_b", "n_reviews")
