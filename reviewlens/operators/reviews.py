"""Review files as lines: choose the files, drop their headers, parse them naively.

Input is a line table ``(file_path, line_no, value[, landed_at])`` – one row per physical line
of a landed review file, as :mod:`reviewlens.sources.text_files` reads it from gzip exports or
as it is stored in the ``review_lines`` table.

The naive parse keeps the behaviour of the original loader: it splits at every comma and does
not honour CSV quoting, so a comment's commas become blanks and every comment starts with a
blank. :mod:`reviewlens.operators.quoted` parses the same lines as real CSV.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import (
    STANDARD_REVIEW_HEADER, is_month, is_review_file, location_from_path, month_folder,
    previous_quarter_months,
)
from reviewlens.schemas import CLEAN_COLUMNS
from reviewlens.session import store

MIN_FIELDS = 6


def review_file_lines(lines: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Lines of review files, optionally only those in the given month folders."""
    cond = is_review_file(F.col("file_path"))
    if months is not None:
        cond = cond & month_folder(F.col("file_path")).isin(list(months))
    return lines.where(cond)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its line 1 as ``header``.

    Lines with the same (file_path, line_no) are copies, so ``min`` just picks the text.
    """
    return (lines.where(F.col("line_no") == 1)
            .groupBy("file_path").agg(F.min("value").alias("header")))


def with_header_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_header``: the line equals its own file's line 1 (compared exactly).

    The headers are stored first: Spark then knows that they are small and sends them to the lines,
    instead of shuffling every line to its header.
    """
    joined = lines.join(store(file_headers(lines), "file-headers"), "file_path", "left")
    return (joined.withColumn("is_header", F.col("value").eqNullSafe(F.col("header")))
            .drop("header"))


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Remove every line equal to its own file's header, line 1 included."""
    return with_header_flag(lines).where(~F.col("is_header")).drop("is_header")


def field_count(value: Column) -> Column:
    return F.size(F.split(value, ","))


def naive_review_columns(value: Column, location: Column) -> list[Column]:
    """The five clean columns of one line under the naive parse.

    A line of fewer than six comma-separated fields becomes ('NONE', NULL, NULL, NULL, NULL).
    Otherwise fields 0, 2 and 4 are kept and the comment is every field from 5 on, each after
    one blank – that is, the tail after the fifth comma with its commas turned into blanks.
    """
    head = F.split(value, ",", MIN_FIELDS)
    valid = F.size(head) >= MIN_FIELDS
    return [
        F.when(valid, location).otherwise(F.lit("NONE")).alias("location"),
        F.when(valid, F.get(head, 0)).alias("listing_id"),
        F.when(valid, F.get(head, 2)).alias("date"),
        F.when(valid, F.get(head, 4)).alias("reviewer_name"),
        F.when(valid, F.concat(F.lit(" "), F.translate(F.get(head, 5), ",", " "))).alias("comments"),
    ]


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Header-free review lines to ``file_path, line_no`` plus the five clean columns."""
    loc = location_from_path(F.col("file_path"))
    return lines.select("file_path", "line_no", *naive_review_columns(F.col("value"), loc))


def clean_reviews(lines: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Clean review rows of all review files (or of the given month folders)."""
    parsed = parse_review_lines(drop_header_lines(review_file_lines(lines, months)))
    return parsed.select(*CLEAN_COLUMNS)


def ingest_quarter(lines: DataFrame, as_of: _dt.date) -> DataFrame:
    """Clean rows of the review files of the calendar quarter before ``as_of``'s quarter."""
    return clean_reviews(lines, previous_quarter_months(as_of))


def select_quarter_files(lines: DataFrame, as_of: _dt.date) -> DataFrame:
    """Review files of the previous quarter's month folders, with location and line count."""
    months = previous_quarter_months(as_of)
    return (review_file_lines(lines, months)
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
            .select("file_path",
                    month_folder(F.col("file_path")).alias("snapshot_month"),
                    location_from_path(F.col("file_path")).alias("location"),
                    "n_lines"))


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Per review file: all lines, header lines, valid and quarantined rows of the naive parse."""
    flagged = with_header_flag(review_file_lines(lines))
    ok = field_count(F.col("value")) >= MIN_FIELDS
    hdr = F.col("is_header")
    return (flagged.groupBy("file_path").agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.count(F.when(hdr, 1)).alias("n_header"),
                F.count(F.when(~hdr & ok, 1)).alias("n_valid"),
                F.count(F.when(~hdr & ~ok, 1)).alias("n_quarantined"))
            .select("file_path", location_from_path(F.col("file_path")).alias("location"),
                    "n_lines", "n_header", "n_valid", "n_quarantined"))


def header_variants(lines: DataFrame) -> DataFrame:
    """Distinct header lines of review files and how many files use each."""
    return (file_headers(review_file_lines(lines))
            .groupBy("header").agg(F.count(F.lit(1)).alias("n_files"))
            .withColumn("standard", F.col("header") == F.lit(STANDARD_REVIEW_HEADER)))


def late_review_files(lines: DataFrame) -> DataFrame:
    """Review files that landed after the quarterly run that should have read them.

    A file of month m belongs to m's quarter Q and is read by the run in the quarter after Q;
    it is late when it lands at or after 00:00 UTC of the second quarter after Q.
    """
    month = month_folder(F.col("file_path"))
    files = (review_file_lines(lines).where(is_month(month))
             .groupBy("file_path").agg(F.max("landed_at").alias("landed_at"),
                                       F.count(F.lit(1)).alias("n_lines")))
    month = month_folder(F.col("file_path"))
    deadline = F.add_months(F.trunc(F.to_date(F.concat(month, F.lit("-01"))), "quarter"), 6)
    deadline_micros = F.unix_date(deadline).cast("long") * F.lit(86_400_000_000)
    return (files.where(F.unix_micros("landed_at") >= deadline_micros)
            .select("file_path", location_from_path(F.col("file_path")).alias("location"),
                    month.alias("snapshot_month"), "landed_at", "n_lines"))


def latest_quarter_as_of(lines: DataFrame) -> _dt.date:
    """A date in the quarter after the newest review snapshot month of the lines.

    Used to run the quarterly ingestion for the most recent complete quarter of a landing
    zone; only one value reaches the driver.
    """
    month = month_folder(F.col("file_path"))
    row = (review_file_lines(lines).where(is_month(month))
           .agg(F.max(month).alias("m")).first())
    if row is None or row["m"] is None:
        return _dt.date.today()
    year, mon = (int(x) for x in row["m"].split("-"))
    mon = 3 * ((mon - 1) // 3) + 1 + 3
    if mon > 12:
        year, mon = year + 1, mon - 12
    return _dt.date(year, mon, 1)
