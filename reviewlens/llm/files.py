"""Files that tasks write themselves: opening them on shared storage and placing their rows."""

from __future__ import annotations

from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path behind a folder as Spark names it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def create(folder: str, name: str) -> BinaryIO:
    """Open a new file for writing. Callers give every task attempt a name of its own, so a
    task that is run again never touches the file of an earlier attempt."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}", compression=None)


def one_task_each(files: DataFrame) -> DataFrame:
    """Deal out a list of distinct files (``file``) to about as many tasks.

    The number is given because Spark merges partitions as short as these into one otherwise.
    """
    return files.repartition(max(files.count(), 1), "file")


def before_part(rows: DataFrame, amount: str) -> DataFrame:
    """``before, earlier``: for part ``before``, the sum of ``amount`` over all rows of smaller parts.

    Parts are the numbers of ordered partitions, so the window holds one row per partition.
    """
    sums = rows.groupBy("part").agg(F.sum(amount).alias("total"))
    window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(F.col("part").alias("before"), F.coalesce(F.sum("total").over(window), F.lit(0)).alias("earlier"))
