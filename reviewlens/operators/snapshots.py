"""Review history across snapshots: the keyed review table, deltas, removals and edits.

A snapshot file holds every review of its location published by its date, so the same review
recurs in later snapshots, sometimes edited, sometimes gone. These operators work on the quoted
parse with ``snapshot_month`` and ``landed_at`` (``parse_reviews_quoted(..., with_snapshot=True)``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import location_from_path, month_folder
from reviewlens.session import store

VERSION_ORDER = ["snapshot_month", "landed_at", "file_path", "line_no"]
REVIEW_VALUE = ["listing_id", "date", "reviewer_id", "reviewer_name", "comments"]
LATEST_COLUMNS = ["review_id", "listing_id", "location", "date", "reviewer_id", "reviewer_name",
                  "comments", "snapshot_month", "first_snapshot_month", "n_files"]


def _order() -> Column:
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def latest_reviews(parsed: DataFrame, said: tuple[str, ...] = ("comments",)) -> DataFrame:
    """One row per review_id: its newest version, first month seen and number of files.

    Equivalent to merging every snapshot, oldest first, into a table keyed by review_id. The
    ``max_by`` is a partial aggregate, so each review's versions are reduced map-side. A review is in few
    files, which are gathered as a set: counting them apart would shuffle every version once more.
    ``said`` names the columns with the comment or what is needed of it. They are aggregated apart, so that
    Spark drops the texts before the shuffle in jobs that don't use them.
    """
    rows = parsed.where(F.col("review_id").isNotNull())
    payload = F.struct("listing_id", "location", "date", "reviewer_id", "reviewer_name", "snapshot_month")
    g = rows.groupBy("review_id").agg(
        F.max_by(payload, _order()).alias("_v"),
        F.max_by(F.struct(*said), _order()).alias("_said"),
        F.min("snapshot_month").alias("first_snapshot_month"),
        F.size(F.collect_set("file_path")).cast("long").alias("n_files"))
    return g.select("review_id", "_v.listing_id", "_v.location", "_v.date", "_v.reviewer_id",
                    "_v.reviewer_name", *[f"_said.{c}" for c in said], "_v.snapshot_month",
                    "first_snapshot_month", "n_files")


def merge_snapshot(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one batch of newer snapshot files into the keyed review table.

    ``table`` has the columns of :func:`latest_reviews` plus ``_version`` (the ordering
    struct of its current row); ``batch`` is parsed rows of files not merged before. Changed
    reviews are updated, new ones inserted, untouched ones kept: a MERGE expressed as a full
    outer join on review_id.
    """
    b = keyed_review_table(batch)
    t = table.alias("t")
    n = b.alias("n")
    j = t.join(n, F.col("t.review_id") == F.col("n.review_id"), "full_outer")
    take_new = F.col("t.review_id").isNull() | (
        F.col("n.review_id").isNotNull() & (F.col("n._version") > F.col("t._version")))
    out = [F.coalesce(F.col("t.review_id"), F.col("n.review_id")).alias("review_id")]
    for c in ["listing_id", "location", "date", "reviewer_id", "reviewer_name", "comments",
              "snapshot_month", "_version"]:
        out.append(F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    out.append(F.least(F.col("t.first_snapshot_month"), F.col("n.first_snapshot_month"))
               .alias("first_snapshot_month"))
    out.append((F.coalesce(F.col("t.n_files"), F.lit(0)) + F.coalesce(F.col("n.n_files"), F.lit(0)))
               .alias("n_files"))
    return j.select(*out)


def keyed_review_table(parsed: DataFrame) -> DataFrame:
    """The keyed review table of ``parsed`` with the ``_version`` column merges compare."""
    rows = parsed.where(F.col("review_id").isNotNull())
    payload = F.struct(*[F.col(c) for c in
                         ["listing_id", "location", "date", "reviewer_id", "reviewer_name",
                          "comments", "snapshot_month"]])
    g = rows.groupBy("review_id").agg(
        F.max_by(F.struct(payload.alias("p"), _order().alias("o")), _order()).alias("_v"),
        F.min("snapshot_month").alias("first_snapshot_month"),
        F.size(F.collect_set("file_path")).cast("long").alias("n_files"))
    return g.select("review_id", *[F.col(f"_v.p.{c}").alias(c) for c in
                                   ["listing_id", "location", "date", "reviewer_id",
                                    "reviewer_name", "comments", "snapshot_month"]],
                    F.col("_v.o").alias("_version"), "first_snapshot_month", "n_files")


def listing_review_stats(latest: DataFrame) -> DataFrame:
    rows = latest.where(F.col("listing_id").isNotNull())
    return rows.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("reviewer_id").alias("n_reviewers"),
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"),
        F.count_distinct("location").alias("n_locations"))


def reviewer_activity(latest: DataFrame) -> DataFrame:
    rows = latest.where(F.col("reviewer_id").isNotNull())
    return rows.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("listing_id").alias("n_listings"),
        F.count_distinct("location").alias("n_locations"),
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"),
        F.count_distinct("reviewer_name").alias("names"))


def review_volume_by_month(latest: DataFrame) -> DataFrame:
    """Per (location, month of review date): reviews, listings and the running review total."""
    rows = latest.where(F.col("date").isNotNull()).withColumn("month", F.date_format("date", "yyyy-MM"))
    g = rows.groupBy("location", "month").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("listing_id").alias("n_listings"))
    w = Window.partitionBy("location").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("cum_reviews", F.sum("n_reviews").over(w))


def comment_lengths(reviews: DataFrame) -> DataFrame:
    """Add the comment's ``length`` and whether it is ``empty``, which spares a job the texts."""
    return (reviews.withColumn("length", F.length(F.coalesce(F.col("comments"), F.lit(""))).cast("long"))
            .withColumn("empty", F.col("comments").isNull() | F.col("comments").rlike(r"(?U)^\s*$")))


def comment_length_stats(lengths: DataFrame) -> DataFrame:
    """Per location, over the newest reviews with the columns of :func:`comment_lengths`."""
    return lengths.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("length").alias("mean_length"),
        F.max("length").alias("max_length"),
        F.avg(F.col("empty").cast("double")).alias("empty_share"))


def snapshot_files(lines: DataFrame) -> DataFrame:
    """Review files with location, month and the location's previous snapshot file."""
    from reviewlens.operators.reviews import review_file_lines
    files = (review_file_lines(lines).select("file_path").distinct()
             .select("file_path", location_from_path(F.col("file_path")).alias("location"),
                     month_folder(F.col("file_path")).alias("snapshot_month")))
    # Files of one month share their predecessor: the last file of the greatest smaller month.
    months = files.where(F.col("snapshot_month").isNotNull()).groupBy("location", "snapshot_month").agg(F.max("file_path").alias("_last"))
    w = Window.partitionBy("location").orderBy("snapshot_month")
    previous = (months.withColumn("prev_file", F.lag("_last").over(w))
                .withColumn("prev_month", F.lag("snapshot_month").over(w)).drop("_last"))
    return files.join(previous, ["location", "snapshot_month"], "left")


def _file_reviews(parsed: DataFrame) -> DataFrame:
    """One row per (file, review_id): the review's last version within the file.

    ``said`` is a digest of the comment, which is enough to tell whether it changed.
    """
    said = F.unhex(F.sha2("comments", 256)).alias("said")
    return (parsed.where(F.col("review_id").isNotNull())
            .groupBy("file_path", "review_id")
            .agg(F.max_by(F.struct(said, "listing_id"), "line_no").alias("_v"))
            .select("file_path", "review_id", "_v.said", "_v.listing_id"))


def _paired_with_previous(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each file's reviews full-outer-joined with its previous snapshot's reviews."""
    cur = store(_file_reviews(parsed), "file-reviews")
    prev = (cur.join(files.where(F.col("prev_file").isNotNull())
                     .select(F.col("file_path").alias("_next"), F.col("prev_file").alias("file_path")),
                     "file_path")
            .select(F.col("_next").alias("file_path"), "review_id",
                    F.col("said").alias("prev_said"), F.col("listing_id").alias("prev_listing_id"),
                    F.lit(True).alias("_in_prev")))
    cur = cur.withColumn("_in_cur", F.lit(True))
    return cur.join(prev, ["file_path", "review_id"], "full_outer")


def snapshot_deltas(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per review file: reviews, new since the previous snapshot, removed and edited."""
    p = _paired_with_previous(files, parsed)
    in_cur = F.coalesce(F.col("_in_cur"), F.lit(False))
    in_prev = F.coalesce(F.col("_in_prev"), F.lit(False))
    g = p.groupBy("file_path").agg(
        F.count(F.when(in_cur, 1)).alias("n_reviews"),
        F.count(F.when(in_cur & ~in_prev, 1)).alias("n_new"),
        F.count(F.when(in_prev & ~in_cur, 1)).alias("n_removed"),
        F.count(F.when(in_cur & in_prev & ~F.col("said").eqNullSafe(F.col("prev_said")), 1))
        .alias("n_edited"))
    out = files.join(g, "file_path", "left")
    zero = F.lit(0).cast("long")
    return out.select("file_path", "location", "snapshot_month",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in ["n_reviews", "n_new", "n_removed", "n_edited"]])


def removed_reviews(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Reviews present in a location's previous snapshot file and absent from the next one."""
    p = _paired_with_previous(files, parsed)
    gone = p.where(F.col("_in_prev") & F.col("_in_cur").isNull())
    return (gone.join(files.select("file_path", "location", "snapshot_month", "prev_month"), "file_path")
            .select("location", "review_id", F.col("prev_listing_id").alias("listing_id"),
                    F.col("prev_month").alias("last_seen_month"), "snapshot_month"))


def review_changes(parsed: DataFrame) -> DataFrame:
    """Reviews whose content differs between snapshots, first and last comment, change month.

    The window is per review id, which holds one row per snapshot containing it.
    """
    rows = parsed.where(F.col("review_id").isNotNull()).withColumn(
        "_val", F.struct(*[F.col(c) for c in REVIEW_VALUE]))
    w = Window.partitionBy("review_id").orderBy(*VERSION_ORDER)
    rows = rows.withColumn("_first", F.first("_val").over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    differs = ~F.col("_val").eqNullSafe(F.col("_first"))
    g = rows.groupBy("review_id").agg(
        F.size(F.collect_set("_val")).cast("long").alias("n_versions"),
        F.min_by("comments", _order()).alias("first_comments"),
        F.max_by("comments", _order()).alias("last_comments"),
        F.min_by("snapshot_month", _order()).alias("first_month"),
        F.min_by(F.when(differs, F.col("snapshot_month")),
                 F.when(differs, _order())).alias("changed_month"))
    return g.where(F.col("n_versions") > 1)


def approx_distinct_by(rows: DataFrame, group: str, column: str, out: str, lg_k: int = 14) -> DataFrame:
    """Distinct-count estimate per group with a mergeable HLL sketch (exact for small counts).

    With lg_k = 14 the relative standard error is about 0.8%; sketches are built map-side and
    merged, so a hot group never needs its distinct values in one place. The sketch skips empty
    texts, so every value is counted with a prefix.
    """
    return (rows.where(F.col(column).isNotNull()).groupBy(group)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), lg_k)).cast("double").alias(out)))


def approx_comment_length_quantiles(lengths: DataFrame, accuracy: int = 10_000) -> DataFrame:
    g = lengths.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("location", "n_reviews", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99"))
