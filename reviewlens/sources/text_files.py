"""Raw delivered text files (plain or gzip) as a line table.

``read_text_lines`` returns ``file_path, line_no, value, landed_at`` – the same shape as the
stored line tables – so every job can run directly on a landing zone of exported files.

Line numbers: each task reads its piece of a file from start to end, so consecutive row ids number
the lines of a piece. Counting the lines of every piece first then places the pieces of a large
plain file one after the other; a gzip file is one piece.

Spark's line reader drops a UTF-8 byte-order mark at the very start of a file, so a header
written with one reads the same as one without; header removal compares each file with its
own line 1 and is unaffected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, paths: str | Iterable[str], root: str | None = None,
                    name_glob: str | None = None, line_end: str | None = None) -> DataFrame:
    """Lines of the text files under ``paths`` with file path, 1-based line number and the
    file's modification time as ``landed_at``.

    ``root`` is stripped from the front of each file path so paths read like
    ``<yyyy-mm>/<file>``; ``name_glob`` keeps only file names matching it (for example
    ``?*reviews.csv.gz``). Month selection is done with the path itself, e.g. a brace glob
    ``landing/{2023-10,2023-11,2023-12}/``. Lines end at a line feed, a carriage return or both, or
    only at ``line_end``. Folders below ``paths`` are read too.
    """
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if line_end:
        reader = reader.option("lineSep", line_end)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    sources = [paths] if isinstance(paths, str) else list(paths)
    raw = reader.load(sources).select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path"),
        F.col("value"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_piece"), F.monotonically_increasing_id().alias("_id"))
    pieces = raw.groupBy("file_path", "_piece").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = F.col("_id") - F.col("_first") + F.col("_before") + 1
    out = (raw.join(pieces, ["file_path", "_piece"])
           .select("file_path", number.cast("int").alias("line_no"), "value", "landed_at"))
    if root:
        prefix = root.rstrip("/") + "/"
        start = F.locate(prefix, F.col("file_path"))
        out = out.withColumn("file_path", F.when(start > 0, F.col("file_path").substr(
            start + F.lit(len(prefix)), F.lit(1 << 20))).otherwise(F.col("file_path")))
    return out
