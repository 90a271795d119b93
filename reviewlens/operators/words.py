"""Word summaries of listings and locations.

The summary answers *which words do a listing's reviews use most?* Each comment is cleaned to
ASCII letters, digits, blanks and hyphens and split at single blanks. Joining a listing's
comments with a blank and then splitting at blanks gives the same tokens as splitting each
comment, so the plan tokenises every review where it is read and counts ``(listing, word)``
with a map-side partial aggregate. No listing's text is ever gathered into one value: a
listing holding a tenth of all reviews contributes only its distinct words to the shuffle.

Ranking keeps ``k`` rows per group with ``row_number() <= k``; Spark plans that as a partial
``WindowGroupLimit`` on each task before the exchange, so at most ``k`` rows per group and
task cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.joins import join_same
from reviewlens.functions.text import NON_WORD_PATTERN, normalised_words, summary_tokens


def listing_area(clean: DataFrame) -> DataFrame:
    """One area per listing: the smallest location among its rows (binary order).

    Also the number of distinct locations and of rows. NULL listing ids are ignored.
    """
    return (clean.where(F.col("listing_id").isNotNull())
            .groupBy("listing_id").agg(
                F.min("location").alias("area"),
                F.count_distinct("location").alias("n_locations"),
                F.count(F.lit(1)).alias("n_rows")))


def concat_comments(clean: DataFrame) -> DataFrame:
    """All comments of each listing (NULL listing id is one group) in one text.

    Non-NULL comments are sorted in binary order and joined with one blank; '' when a group
    has none. The output value itself holds the whole group's text, so this is for export and
    inspection; the summaries never build it.
    """
    return (clean.groupBy("listing_id")
            .agg(F.concat_ws(" ", F.array_sort(F.collect_list("comments"))).alias("all_comments")))


def word_counts(clean: DataFrame, pattern: str = NON_WORD_PATTERN,
                group: str = "listing_id") -> DataFrame:
    """Occurrences of each non-empty token per group, case kept: ``group, word, cnt``.

    Only a count is kept for each word, so Spark counts in a hash table of different words and never
    sorts the tokens that a task reads.
    """
    tokens = F.filter(summary_tokens(F.col("comments"), pattern), lambda t: t != "")
    return (clean.where(F.col(group).isNotNull()).select(group, F.explode(tokens).alias("word"))
            .groupBy(group, "word").agg(F.count(F.lit(1)).alias("cnt")))


def listing_word_counts(clean: DataFrame, pattern: str = NON_WORD_PATTERN) -> DataFrame:
    """``listing_id, area, word, cnt`` for every word a listing's reviews use.

    The area comes from an aggregate of (listing_id, location) that never touches the text.
    """
    areas = listing_area(clean).select("listing_id", "area")
    return (word_counts(clean, pattern).join(areas, "listing_id")
            .select("listing_id", "area", "word", F.col("cnt").cast("long").alias("cnt")))


def top_k_joined(counts: DataFrame, group: str | list[str], k: int, order: list[Column],
                 out: str, word: str = "word") -> DataFrame:
    """Keep the first ``k`` words of each group under ``order`` and join them with ','."""
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = counts.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    return (ranked.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("rn", word))).alias("_ranked"))
            .select(*keys, F.array_join(F.transform("_ranked", lambda x: x[word]), ",").alias(out)))


def _ranked_with_area(clean: DataFrame, counts: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """Each listing of ``clean`` with its ``area``, the smallest location of its rows, and its first ``k`` words.

    The area comes from the listings' different locations, which never touch the text.
    """
    top = top_k_joined(counts, "listing_id", k, order, "most_frequent_used_words")
    areas = clean.select("listing_id", "location").distinct().groupBy("listing_id").agg(F.min("location").alias("area"))
    return join_same(areas, top, ["listing_id"], "left").select("listing_id", "area", "most_frequent_used_words")


def top_words(clean: DataFrame, k: int = 5, pattern: str = NON_WORD_PATTERN) -> DataFrame:
    """The default summary: each listing's ``k`` most used words, ties by word.

    One row per listing with at least one word: listing_id, area, most_frequent_used_words.
    """
    top = _ranked_with_area(clean, word_counts(clean, pattern), k, [F.desc("cnt"), F.asc("word")])
    return top.where(F.col("most_frequent_used_words").isNotNull())


def top_words_literal(clean: DataFrame, k: int = 5, pattern: str = NON_WORD_PATTERN) -> DataFrame:
    """The summary as the original job computed it.

    Quarantined rows stay (NULL listing id forms one group, area 'NONE'), empty tokens count
    as words, and words are ranked by count *ascending* (so the rarest come first), ties by
    word. A group whose comments are all NULL has no token and yields ''.
    """
    counts = (clean.select("listing_id", F.explode(summary_tokens(F.col("comments"), pattern)).alias("word"))
              .groupBy("listing_id", "word").agg(F.count(F.lit(1)).alias("cnt")))
    top = _ranked_with_area(clean, counts, k, [F.asc("cnt"), F.asc("word")])
    return top.fillna("", ["most_frequent_used_words"])


def top_words_by_area(clean: DataFrame, k: int = 10, pattern: str = NON_WORD_PATTERN) -> DataFrame:
    """Each location's ``k`` most used words (quarantined rows excluded)."""
    rows = clean.where(F.col("location") != "NONE")
    counts = word_counts(rows, pattern, group="location")
    return top_k_joined(counts, "location", k, [F.desc("cnt"), F.asc("word")], "words")


def top_words_normalised(reviews: DataFrame, areas: DataFrame, k: int = 5,
                         stop_words=None) -> DataFrame:
    """Readable summary: lower-cased Unicode words, no stop words or one-letter words.

    ``reviews`` needs ``listing_id`` and ``comments``; ``areas`` maps listing_id to area.
    """
    from reviewlens.functions.text import DEFAULT_STOP_WORDS
    stops = DEFAULT_STOP_WORDS if stop_words is None else stop_words
    tokens = (reviews.where(F.col("listing_id").isNotNull())
              .select("listing_id", F.explode(normalised_words(F.col("comments"), stops)).alias("word")))
    counts = tokens.groupBy("listing_id", "word").agg(F.count(F.lit(1)).alias("cnt"))
    top = top_k_joined(counts, "listing_id", k, [F.desc("cnt"), F.asc("word")], "words")
    return top.join(areas, "listing_id").select("listing_id", "area", "words")


def distinctive_words(listing_counts: DataFrame, k: int = 5) -> DataFrame:
    """Each listing's ``k`` words with the highest tf-idf, ``cnt * ln(N / df)``.

    N is the number of listings with a word and df(w) the number of listings using w; words
    every listing uses score 0 and are dropped. N is a scalar subquery, evaluated once and
    inlined, so no row is ever joined against a one-row table.
    """
    n_listings = listing_counts.select(F.count_distinct("listing_id")).scalar()
    doc_freq = listing_counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = (listing_counts.join(doc_freq, "word")
              .withColumn("score", F.col("cnt") * F.log(n_listings.cast("double") / F.col("df")))
              .where(F.col("score") > 0))
    w = Window.partitionBy("listing_id").orderBy(F.desc("score"), F.asc("word"))
    ranked = scored.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    return (ranked.groupBy("listing_id", "area")
            .agg(F.array_sort(F.collect_list(F.struct("rn", "word", "score"))).alias("_r"))
            .select("listing_id", "area",
                    F.array_join(F.transform("_r", lambda x: x["word"]), ",").alias("words"),
                    F.col("_r")[0]["score"].alias("top_score")))


def top_word_counts_by_location(clean: DataFrame, k: int = 10,
                                pattern: str = NON_WORD_PATTERN) -> DataFrame:
    """Each location's ``k`` most used words with their counts and rank, in one pass.

    Counts come from a map-side partial aggregate of (location, word), so each task sends at
    most one row per distinct word and location; they are exact, which satisfies any
    additive error bound on the estimate, and the ranking keeps ``k`` rows per location.
    """
    rows = clean.where(F.col("location") != "NONE")
    counts = word_counts(rows, pattern, group="location")
    w = Window.partitionBy("location").orderBy(F.desc("cnt"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("location", "word", F.col("cnt").cast("long").alias("est_count"),
                         F.col("rank").cast("int"))
