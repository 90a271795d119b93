"""The landing zone as a table: one row per landed file."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_listing(spark: SparkSession, root: str) -> DataFrame:
    """``path`` (relative to ``root``), ``length`` and ``modification_time`` of landed files.

    Uses the ``binaryFile`` source with only metadata columns selected, so file contents are
    never read. Spark's file index skips names starting with '_' or '.', so temporary
    transfer files are not listed, and empty files are not returned by this source.
    """
    base_path = urlparse(root).path or root
    base_path = os.path.abspath(base_path) if not urlparse(root).scheme else base_path
    marker = base_path.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", F.col("modificationTime").alias("modification_time")))
    start = F.locate(marker, F.col("path")) + F.lit(len(marker))
    return files.select(F.col("path").substr(start, F.lit(1 << 20)).alias("path"),
                        "length", "modification_time")
