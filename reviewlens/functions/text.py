"""Column expressions for file names, quarters and review tokens.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the word summary keeps: ASCII letters, digits, blank and hyphen.
NON_WORD_PATTERN = "[^a-zA-Z0-9 -]"

# Suffix of a review file name; the location is the name without it and one separator.
REVIEW_SUFFIX = "reviews.csv.gz"

# Header of a review CSV export.
STANDARD_REVIEW_HEADER = "listing_id,id,date,reviewer_id,reviewer_name,comments"

# Default stop words of the normalised summary.
DEFAULT_STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from", "had", "has",
    "have", "i", "in", "is", "it", "its", "of", "on", "or", "our", "so", "that", "the",
    "there", "they", "this", "to", "us", "was", "we", "were", "will", "with", "would", "you",
)

# A word of the normalised summary: a maximal run of Unicode letters and decimal digits.
UNICODE_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def path_segment(path: Column, n: int) -> Column:
    """The n-th '/'-separated segment counted from the end (1 = last); NULL if absent."""
    return F.try_element_at(F.split(path, "/"), F.lit(-n))


def file_name(path: Column) -> Column:
    return path_segment(path, 1)


def month_folder(path: Column) -> Column:
    """The folder that holds the file: the snapshot month ``yyyy-mm`` for landed files."""
    return path_segment(path, 2)


def is_review_file(path: Column) -> Column:
    """True for names that end in ``reviews.csv.gz`` and are longer than it."""
    name = file_name(path)
    return name.endswith(REVIEW_SUFFIX) & (F.length(name) > len(REVIEW_SUFFIX))


def location_from_path(path: Column) -> Column:
    """The file name without the suffix and the one separator before it, kept as written."""
    name = file_name(path)
    return name.substr(F.lit(1), F.length(name) - (len(REVIEW_SUFFIX) + 1))


def is_month(text: Column) -> Column:
    """True when ``text`` is a valid ``yyyy-mm`` month."""
    return text.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")


def previous_quarter_months(as_of: _dt.date) -> list[str]:
    """The three ``yyyy-mm`` months of the calendar quarter before the quarter of ``as_of``."""
    quarter_start_month = 3 * ((as_of.month - 1) // 3) + 1
    year, month = as_of.year, quarter_start_month
    out = []
    for back in (3, 2, 1):
        m, y = month - back, year
        if m <= 0:
            m, y = m + 12, y - 1
        out.append(f"{y:04d}-{m:02d}")
    return out


def previous_quarter_months_col(as_of: Column) -> Column:
    """Column form of :func:`previous_quarter_months`: ``array<string>`` of three months."""
    start = F.trunc(as_of, "quarter")
    return F.transform(F.sequence(F.lit(-3), F.lit(-1)),
                       lambda i: F.date_format(F.add_months(start, i), "yyyy-MM"))


def quarter_label(d: Column) -> Column:
    """``yyyy-Qn`` of a date."""
    return F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string"))


def strip_non_word(text: Column, pattern: str = NON_WORD_PATTERN) -> Column:
    """Delete every character matched by ``pattern`` (by default all but [a-zA-Z0-9 -])."""
    return F.regexp_replace(text, pattern, "")


def split_blank(text: Column) -> Column:
    """Split at each single blank, keeping empty tokens."""
    return F.split(text, " ")


def summary_tokens(text: Column, pattern: str = NON_WORD_PATTERN) -> Column:
    """Tokens of the word summary: cleaned text split at single blanks (empty tokens kept)."""
    return split_blank(strip_non_word(text, pattern))


def unicode_words(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(UNICODE_WORD_PATTERN), 0)


def normalised_words(text: Column, stop_words=DEFAULT_STOP_WORDS) -> Column:
    """Unicode words without one-character words and stop words."""
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(unicode_words(text),
                    lambda w: (F.length(w) > 1) & ~F.array_contains(stops, w))


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_utc_timestamp(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Parse local text as a UTC instant; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))
