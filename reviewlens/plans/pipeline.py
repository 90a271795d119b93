"""Scheduled jobs: re-runnable quarterly ingestion and the acquire-ingest-summarise run."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import previous_quarter_months
from reviewlens.operators import reviews as R
from reviewlens.plans.acquire import fetch_pending
from reviewlens.plans.reviews import read_clean_reviews, summarise_clean_table, write_clean_reviews
from reviewlens.session import work_dir
from reviewlens.sources import tables

QUARTER_COLUMN = "ingest_quarter"


class EmptyStageError(RuntimeError):
    """A stage produced no rows, so later stages must not run."""


def check_non_empty(stage: str, df: DataFrame) -> int:
    """Count a stage's rows and fail the job when there are none."""
    n = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if n == 0:
        raise EmptyStageError(f"stage {stage!r} produced no rows")
    return n


def quarter_of(as_of: _dt.date) -> str:
    """Label ``yyyy-Qn`` of the quarter that a run on ``as_of`` ingests (the previous one)."""
    first = previous_quarter_months(as_of)[0]
    year, month = int(first[:4]), int(first[5:])
    return f"{year:04d}-Q{(month - 1) // 3 + 1}"


def ingest_quarter_idempotent(lines: DataFrame, as_of: _dt.date, table_path: str) -> None:
    """Store a quarter's clean rows so that running the quarter again replaces them.

    Rows carry the quarter they came from and the table is partitioned by
    (ingest_quarter, location). The quarter's whole folder is replaced, with locations that the
    new delivery no longer has; other quarters stay untouched.
    """
    tables.write_partitioned(R.ingest_quarter(lines, as_of), f"{table_path}/{QUARTER_COLUMN}={quarter_of(as_of)}",
                             "location", mode="overwrite")


def ingest_quarters(spark: SparkSession, lines: DataFrame, as_of_dates: Iterable[_dt.date],
                    table_path: str) -> DataFrame:
    """Run the quarterly ingestion for each date in order; return the stored clean rows."""
    for day in as_of_dates:
        ingest_quarter_idempotent(lines, day, table_path)
    return read_clean_reviews(spark, table_path)


def ingest_quarters_idempotent(spark: SparkSession, root: str, as_of_dates=None) -> DataFrame:
    """Quarterly ingestion run for a list of dates that may repeat a quarter.

    Without a list, runs the newest quarter, the one before it, then the newest again.
    """
    lines = tables.review_lines(spark, root)
    if as_of_dates is None:
        newest = R.latest_quarter_as_of(lines)
        earlier = (_dt.date(newest.year - 1, 10, 1) if newest.month <= 3
                   else _dt.date(newest.year, newest.month - 3, 1))
        as_of_dates = [newest, earlier, newest]
    days = [d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)) for d in as_of_dates]
    return ingest_quarters(spark, lines, days, work_dir(spark, "clean_by_quarter"))


def acquire_ingest_summarise(spark: SparkSession, root: str, as_of=None,
                             landing_root: str | None = None, opener=None) -> DataFrame:
    """Acquisition, last quarter's ingestion and the word summary as one run.

    Stage 1 fetches the dataset files that the index pages offer and the landing zone lacks; a file
    that can't be fetched is recorded with its error and doesn't stop the run. Stage 2 ingests the
    quarter before ``as_of`` into a new clean table; stage 3 summarises that table. Each stage's
    output is checked for rows before the next starts; stage 1's is the landing zone.
    """
    lines = tables.review_lines(spark, root)
    day = (as_of if isinstance(as_of, _dt.date) else
           _dt.date.fromisoformat(str(as_of)) if as_of else R.latest_quarter_as_of(lines))
    fetched = fetch_pending(spark, root, landing_root, opener)
    check_non_empty("landing_zone", tables.landed_files(spark, root).select("path")
                    .unionByName(fetched.where("status = 'ok'").select(F.col("target").alias("path"))))
    clean_path = work_dir(spark, "clean_reviews")
    write_clean_reviews(R.ingest_quarter(lines, day), clean_path)
    check_non_empty("clean_reviews", read_clean_reviews(spark, clean_path))
    summary = summarise_clean_table(spark, clean_path, work_dir(spark, "word_summary"))
    check_non_empty("word_summary", summary)
    return summary
