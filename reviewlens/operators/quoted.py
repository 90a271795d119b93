"""Review files parsed as real quoted CSV, with review and reviewer ids.

A comment with line breaks spans several physical lines, so a line's meaning depends on
whether a quoted field is open when it starts. Each line's effect on that state is one of
four functions (keep, flip, reset to outside, reset to inside); the state at any line is the
composition of all earlier lines' functions. The composition is computed as a two-level scan:
windows over fixed blocks of line numbers within a file, then a window over the (few) block
summaries of each file. No file has to be held in one task, however large it is.

Lines that start outside quotes begin a record. The scan needs only the lines' numbers and functions, and its
summary tells which lines of each block belong to records of several lines. Only those lines are shuffled, to be
gathered (records are small); every other line is a record where it is read. A record of exactly six fields is a
review; anything else, including an unterminated quote, is quarantined with its file and first line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.csv_records import record_fields, transition_code
from reviewlens.functions.text import location_from_path, month_folder
from reviewlens.operators.reviews import review_file_lines
from reviewlens.session import store

#: Lines whose records of several lines are listed together; every line of a block is looked up in its list.
BLOCK_LINES = 500
N_FIELDS = 6


def _odd(n: Column) -> Column:
    return (n % 2) == 1


def _xor(a: Column, b: Column) -> Column:
    return a != b


def _scan_state(rows: DataFrame, keys: list[str], order: str, flip: Column, const: Column,
                const_val: Column, start: Column) -> DataFrame:
    """Add ``_state``: the state before each row, given each row's function and ``start``.

    ``flip``/``const``/``const_val`` classify the row's function. The state before row k is
    the last constant before k, adjusted by the parity of flips after it, or ``start``
    adjusted by all flips before k.
    """
    w_incl = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    r = (rows.withColumn("_f", flip.cast("long")).withColumn("_c", const).withColumn("_cv", const_val)
         .withColumn("_flips_incl", F.sum("_f").over(w_incl)))
    r = (r.withColumn("_flips_before", F.coalesce(F.sum("_f").over(w_excl), F.lit(0)))
         .withColumn("_last_const", F.last(F.when(F.col("_c"), F.struct(
             F.col("_cv").alias("v"), F.col("_flips_incl").alias("n"))), ignorenulls=True).over(w_excl)))
    state = F.when(F.col("_last_const").isNotNull(),
                   _xor(F.col("_last_const.v"), _odd(F.col("_flips_before") - F.col("_last_const.n")))
                   ).otherwise(_xor(start, _odd(F.col("_flips_before"))))
    return r.withColumn("_state", state).drop("_f", "_c", "_cv", "_flips_before", "_last_const")


def numbered_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The lines with text and their block ``_blk``."""
    return (lines.where("value is not null and line_no is not null")
            .withColumn("_blk", F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("long")))


def line_codes(lines: DataFrame) -> DataFrame:
    """Each line's function ``_code`` without its text, stored because several steps read it."""
    # A line without any quote keeps the state, as an empty one does, so its text is not sent to Python.
    quoted = F.when(F.col("value").contains('"'), F.col("value"))
    return store(lines.select("file_path", "line_no", "_blk", transition_code(quoted).alias("_code")), "line-codes")


def _functions() -> tuple[Column, Column, Column]:
    """Whether a line's function flips the state, whether it resets it, and to which state."""
    return F.col("_code") == 1, F.col("_code").isin(0, 3), F.col("_code") == 3


def line_start_states(codes: DataFrame) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside`` (a quoted field is open when the line starts or ends)."""
    flip, const, const_val = _functions()
    # Block-local scan, starting from "unknown" = outside; corrected below when no constant.
    local = _scan_state(codes, ["file_path", "_blk"], "line_no", flip, const, const_val, F.lit(False))
    local = local.withColumn("_has_const_before", F.max(const.cast("int")).over(
        Window.partitionBy("file_path", "_blk").orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)))
    # Summary of each block as one function of its start state: the end state of its last
    # line when the block starts outside (the only end state if the block holds a constant).
    end_from_outside = F.when(const, const_val).otherwise(_xor(F.col("_state"), flip))
    blocks = (local.withColumn("_end", end_from_outside)
              .groupBy("file_path", "_blk")
              .agg(F.max_by("_end", "line_no").alias("_last_end"),
                   F.sum(flip.cast("long")).alias("_flips"),
                   F.max(const.cast("int")).alias("_any_const")))
    # A block with a constant maps every start to the same end; otherwise it flips by parity.
    b_const = F.col("_any_const") == 1
    b_end = F.col("_last_end")
    b_flip = ~b_const & _odd(F.col("_flips"))
    starts = _scan_state(blocks, ["file_path"], "_blk", b_flip, b_const, b_end, F.lit(False))
    starts = starts.select("file_path", "_blk", F.col("_state").alias("_block_start"))
    joined = local.join(starts, ["file_path", "_blk"], "left")
    # Lines after a constant in their block already know their state; the others inherit
    # the block's start state, flipped by the parity of the flips before them.
    inherited = _xor(F.col("_block_start"), _odd(F.col("_flips_incl") - flip.cast("long")))
    start_in = F.when(F.coalesce(F.col("_has_const_before"), F.lit(0)) == 1, F.col("_state")).otherwise(inherited)
    joined = joined.withColumn("starts_inside", start_in)
    return joined.withColumn("ends_inside", F.when(const, const_val).otherwise(_xor(F.col("starts_inside"), flip))).drop(
        "_code", "_state", "_has_const_before", "_block_start", "_flips_incl")


def record_blocks(codes: DataFrame) -> DataFrame:
    """One row per file and block: its records of several lines, and where the file's first record ends.

    ``_long`` lists the ``first`` and ``last`` line of each record of several lines that has a line in the block;
    ``last`` is NULL if the record never ends. ``_header_to`` is the last line of the file's first record.
    """
    inside, stays = F.col("starts_inside"), F.col("ends_inside")
    listed = lambda lines: F.array_sort(F.collect_list(F.when(lines, F.col("line_no"))))
    blocks = (line_start_states(codes).groupBy("file_path", "_blk")
              .agg(listed(~inside & stays).alias("_opens"), listed(inside & ~stays).alias("_closes"), F.min("line_no").alias("_from"),
                   F.min(F.when(~stays, F.col("line_no"))).alias("_closed"),
                   F.min_by(inside, "line_no").alias("_begun"), F.max_by(stays, "line_no").alias("_goes_on")))
    file = Window.partitionBy("file_path")
    before = file.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    after = file.orderBy("_blk").rowsBetween(1, Window.unboundedFollowing)
    nothing = F.array().cast(blocks.schema["_opens"].dataType)
    firsts = F.concat(F.when(F.col("_begun"), F.array(F.max(F.array_max("_opens")).over(before))).otherwise(nothing), "_opens")
    lasts = F.concat("_closes", F.when(F.col("_goes_on"), F.array(F.min(F.array_min("_closes")).over(after))).otherwise(nothing))
    return store(blocks.select(
        "file_path", "_blk", F.arrays_zip(firsts.alias("first"), lasts.alias("last")).alias("_long"),
        F.coalesce(F.min("_closed").over(file), F.min("_from").over(file)).alias("_header_to")), "record-blocks")


def _joined_lines(text: str) -> Column:
    """The text of a group's lines in order."""
    lines = F.array_sort(F.collect_list(F.struct("line_no", text)))
    return F.array_join(F.transform(lines, lambda x: x[text]), "\n")


def records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per CSV record: file_path, line_no of its first line, text (lines joined by \\n).

    A quote that is never closed makes all the rest of its file one record. Only the first line of such
    a record is kept, which is enough to reject it, so a stray quote never gathers a file.
    """
    line = F.col("line_no")
    of = F.get(F.filter("_long", lambda r: (r["first"] <= line) & (r["last"].isNull() | (line <= r["last"]))), 0)
    found = (lines.join(blocks.where(F.size("_long") > 0).select("file_path", "_blk", "_long"), ["file_path", "_blk"], "left")
             .select("file_path", "line_no", "landed_at", F.col("value").alias("text"), of.alias("_of")))
    alone = found.where(F.col("_of").isNull() | (F.col("_of.last").isNull() & (line == F.col("_of.first")))).drop("_of")
    gathered = (found.where("_of.last is not null").groupBy("file_path", F.col("_of.first").alias("_rec"))
                .agg(F.max("landed_at").alias("landed_at"), _joined_lines("text").alias("text")).withColumnRenamed("_rec", "line_no"))
    return alone.unionByName(gathered)


def header_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """The first record of each file: ``file_path, _header``."""
    return store(lines.join(blocks.select("file_path", "_blk", "_header_to"), ["file_path", "_blk"])
                 .where(F.col("line_no") <= F.col("_header_to"))
                 .groupBy("file_path").agg(_joined_lines("value").alias("_header")), "header-records")


def classified_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Body records (header and its repeats, and empty records, removed) with their fields."""
    lines = numbered_lines(review_file_lines(lines), block_lines)
    blocks = record_blocks(line_codes(lines))
    recs = records(lines, blocks).join(header_records(lines, blocks), "file_path", "left")
    body = recs.where(~F.col("text").eqNullSafe(F.col("_header")) & (F.col("text") != "")).drop("_header")
    # Without quotes a record is just its comma-separated fields; only the others' text goes to the parser.
    quoted = F.col("text").contains('"')
    return body.withColumn("fields", F.when(quoted, record_fields(F.when(quoted, F.col("text")))).otherwise(F.split("text", ",")))


def _as_bigint(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))


def _as_date(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_reviews_quoted(lines: DataFrame, block_lines: int = BLOCK_LINES,
                         with_snapshot: bool = False) -> DataFrame:
    """Reviews of all review files as quoted CSV (records of exactly six fields).

    ``with_snapshot`` adds ``snapshot_month`` (the file's month folder) and ``landed_at``.
    """
    c = classified_records(lines, block_lines)
    f = F.col("fields")
    ok = c.where(f.isNotNull() & (F.size(f) == N_FIELDS))
    cols = [
        "file_path", "line_no",
        location_from_path(F.col("file_path")).alias("location"),
        F.get(f, 0).alias("listing_id"),
        _as_bigint(F.get(f, 1)).alias("review_id"),
        _as_date(F.get(f, 2)).alias("date"),
        _as_bigint(F.get(f, 3)).alias("reviewer_id"),
        F.get(f, 4).alias("reviewer_name"),
        F.get(f, 5).alias("comments"),
    ]
    if with_snapshot:
        cols += [month_folder(F.col("file_path")).alias("snapshot_month"), "landed_at"]
    return ok.select(*cols)


def quarantined_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records that are not reviews: file_path, line_no, text and the reason."""
    c = classified_records(lines, block_lines)
    f = F.col("fields")
    reason = (F.when(f.isNull(), "unterminated_quote")
              .when(F.size(f) != N_FIELDS, F.concat(F.lit("fields="), F.size(f).cast("string"))))
    return c.where(reason.isNotNull()).select("file_path", "line_no", "text", reason.alias("reason"))
