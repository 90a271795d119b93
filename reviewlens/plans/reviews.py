"""Review ingestion and word-summary jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import reviews as R
from reviewlens.operators import words as W
from reviewlens.schemas import CLEAN_COLUMNS, CLEAN_REVIEWS, WORD_SUMMARY
from reviewlens.session import store, work_dir
from reviewlens.sources import tables


def _as_date(as_of) -> _dt.date | None:
    if as_of is None or isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


# ---------------------------------------------------------------- stored-table steps

def write_clean_reviews(clean: DataFrame, clean_path: str) -> None:
    """Append clean rows to the location-partitioned table (quarantine lands in NONE).

    Append never touches earlier quarters; see :func:`ingest_quarters_idempotent` for reruns.
    """
    tables.write_partitioned(clean.select(*CLEAN_COLUMNS), clean_path, "location", mode="append")


def read_clean_reviews(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table with its declared five-string schema."""
    return tables.read_partitioned(spark, clean_path, CLEAN_REVIEWS, "location")


def summarise_clean_table(spark: SparkSession, clean_path: str, summary_path: str,
                          preset: str = "default", k: int = 5) -> DataFrame:
    """Read the clean table, summarise each listing and store the summary by area.

    ``preset="default"`` ranks the most used words and overwrites the summary, since it is
    recomputed from all history. ``preset="literal"`` reproduces the original job (rarest
    tokens, empty tokens and quarantined rows included) and appends, as that job did.
    """
    clean = read_clean_reviews(spark, clean_path)
    if preset == "default":
        summary, mode = W.top_words(clean, k), "overwrite"
    elif preset == "literal":
        summary, mode = W.top_words_literal(clean, k), "append"
    else:
        raise ValueError(f"unknown preset {preset!r}")
    tables.write_partitioned(summary, summary_path, "area", mode=mode)
    return tables.read_partitioned(spark, summary_path, WORD_SUMMARY, "area")


# ---------------------------------------------------------------- jobs over a tables folder

def all_clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of every review file of every month (not stored)."""
    return R.clean_reviews(tables.review_lines(spark, root))


def ingest_reviews(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Quarterly ingestion: last quarter's review files appended to a new clean table.

    ``as_of`` picks the quarter (the one before as_of's quarter) and is today by default.
    """
    lines = tables.review_lines(spark, root)
    day = _as_date(as_of) or _dt.date.today()
    clean_path = work_dir(spark, "clean_reviews")
    write_clean_reviews(R.ingest_quarter(lines, day), clean_path)
    return read_clean_reviews(spark, clean_path)


def ingest_newest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """:func:`ingest_reviews` as it ran after the newest quarter that has snapshot folders."""
    return ingest_reviews(spark, root, R.latest_quarter_as_of(tables.review_lines(spark, root)))


def _summary_job(spark: SparkSession, root: str, preset: str) -> DataFrame:
    clean_path = work_dir(spark, "clean_reviews")
    write_clean_reviews(all_clean_reviews(spark, root), clean_path)
    return summarise_clean_table(spark, clean_path, work_dir(spark, "word_summary"), preset)


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """Five most used words per listing over the accumulated clean table."""
    return _summary_job(spark, root, "default")


def top_words_literal(spark: SparkSession, root: str) -> DataFrame:
    """The original job's summary over the accumulated clean table."""
    return _summary_job(spark, root, "literal")


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    return W.listing_word_counts(all_clean_reviews(spark, root))


def listing_area(spark: SparkSession, root: str) -> DataFrame:
    return W.listing_area(all_clean_reviews(spark, root))


def concat_comments(spark: SparkSession, root: str) -> DataFrame:
    return W.concat_comments(all_clean_reviews(spark, root))


def top_words_by_area(spark: SparkSession, root: str) -> DataFrame:
    return W.top_words_by_area(all_clean_reviews(spark, root))


def distinctive_words(spark: SparkSession, root: str) -> DataFrame:
    return W.distinctive_words(store(word_counts(spark, root)))


def select_quarter_files(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    lines = tables.review_lines(spark, root)
    return R.select_quarter_files(lines, _as_date(as_of) or R.latest_quarter_as_of(lines))


def drop_header_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = R.review_file_lines(tables.review_lines(spark, root))
    return R.drop_header_lines(lines.select("file_path", "line_no", "value"))


def parse_review_lines(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_review_lines(drop_header_lines(spark, root))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    return R.quarantine_report(tables.review_lines(spark, root))


def header_variants(spark: SparkSession, root: str) -> DataFrame:
    return R.header_variants(tables.review_lines(spark, root))


def late_review_files(spark: SparkSession, root: str) -> DataFrame:
    return R.late_review_files(tables.review_lines(spark, root))


def clean_reviews_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store all clean rows partitioned by location and read them back as declared."""
    clean_path = work_dir(spark, "clean_reviews")
    write_clean_reviews(all_clean_reviews(spark, root), clean_path)
    return read_clean_reviews(spark, clean_path)


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` clean rows in a repeatable order (a global top-n, not a full sort)."""
    order = [F.asc_nulls_first(c) for c in CLEAN_COLUMNS]
    return all_clean_reviews(spark, root).orderBy(*order).limit(n)


def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the clean reviews, the word summary and the event table."""
    from reviewlens.plans import events as E
    stages = [
        ("clean_reviews", all_clean_reviews(spark, root)),
        ("word_summary", W.top_words(all_clean_reviews(spark, root))),
        ("events", E.ingest_events_rows(spark, root)),
    ]
    counted = None
    for name, df in stages:
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
        counted = one if counted is None else counted.unionByName(one)
    return counted.withColumn("ok", F.col("n_rows") > 0)


def approx_top_words_by_location(spark: SparkSession, root: str) -> DataFrame:
    return W.top_word_counts_by_location(all_clean_reviews(spark, root))


def ingest_review_files(spark: SparkSession, landing_root: str, clean_path: str, as_of=None) -> DataFrame:
    """Quarterly ingestion straight from the landing zone's gzip exports.

    Reads ``<landing_root>/{m1,m2,m3}/`` for the three months of the quarter before ``as_of``
    (today by default), keeping file names ending in, and longer than, ``reviews.csv.gz``;
    appends the clean rows to ``clean_path`` partitioned by location and returns the rows
    written. Months without a folder add nothing; a quarter with no files writes nothing.
    """
    from pyspark.errors import AnalysisException

    from reviewlens.functions.text import previous_quarter_months
    from reviewlens.sources.text_files import read_text_lines
    day = _as_date(as_of) or _dt.date.today()
    months = ",".join(previous_quarter_months(day))
    base = landing_root.rstrip("/")
    try:
        lines = read_text_lines(spark, f"{base}/{{{months}}}/", root=base, name_glob="?*reviews.csv.gz")
    except AnalysisException as exc:
        # The glob matches no folder at all: the quarter has no files.
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], CLEAN_REVIEWS)
    # Paths relative to the landing root read like "<yyyy-mm>/<file>": month and file name are
    # the last two segments, as the line-table rules expect.
    write_clean_reviews(R.clean_reviews(lines), clean_path)
    return read_clean_reviews(spark, clean_path)
