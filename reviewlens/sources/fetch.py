"""Copy manifest URLs byte for byte into a landing zone, on the executors.

Each task streams its rows' URLs to ``<root>/<target>`` through a temporary name in the same
folder and renames it into place only after the whole body arrived, so an interrupted or
retried task never leaves a partial file under a target name. The landing root is a folder or
the address of any storage Arrow can write, and every executor must reach it; the number of
partitions bounds how many transfers run at once. Targets come from links of foreign pages, so
one that would leave the landing root is refused.
"""

from __future__ import annotations

import os
import sys
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's code with the functions that run on executors, so Python workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_STATUS = T.StructType([
    T.StructField("target", T.StringType(), True),
    T.StructField("href", T.StringType(), True),
    T.StructField("bytes", T.LongType(), True),
    T.StructField("status", T.StringType(), True),
])

Opener = Callable[[str], object]


#: Seconds without an answer after which a transfer fails.
TIMEOUT = 30


def open_url(href: str):
    return urllib.request.urlopen(href, timeout=TIMEOUT)


def _local_root(root: str) -> str:
    return root[len("file:"):] if root.startswith("file:") else root


def _storage(root: str) -> tuple[fs.FileSystem, str]:
    if "://" in root and not root.startswith("file:"):
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), os.path.abspath(_local_root(root))


def _fetch_one(href: str, root: str, target: str, opener: Opener, chunk: int) -> int:
    if not target or any(part in ("", ".", "..") for part in target.split("/")):
        raise ValueError("the target is not a path inside the landing root")
    system, base = _storage(root)
    folder, _, name = f"{base}/{target}".rpartition("/")
    tmp = f"{folder}/_{name}.{uuid.uuid4().hex}.tmp"
    size = 0
    with opener(href) as src:
        system.create_dir(folder, recursive=True)
        try:
            with system.open_output_stream(tmp, compression=None) as out:
                while block := src.read(chunk):
                    out.write(block)
                    size += len(block)
            system.move(tmp, f"{folder}/{name}")
        except BaseException:
            if system.get_file_info(tmp).type != fs.FileType.NotFound:
                system.delete_file(tmp)
            raise
    return size


def fetch_manifest(rows: DataFrame, root: str, opener: Opener | None = None, parallelism: int | None = None,
                   order: tuple[str, ...] = (), chunk: int = 1 << 20) -> DataFrame:
    """Fetch every ``href`` of ``rows`` to ``<root>/<target>``; one status row per input row.

    ``status`` is 'ok' or the error text; ``bytes`` is the size written. ``opener`` maps a URL
    to a readable binary stream (:func:`open_url` by default, which also reads ``file://`` URLs).
    ``parallelism`` tasks share the transfers, by default four per core, since they mostly wait. Rows
    with the same target go to one task, which fetches them by the columns of ``order``, so the last
    one remains. The returned DataFrame is lazy: materialise it once.
    """
    opener = opener or open_url

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for target, href in zip(batch["target"], batch["href"]):
                try:
                    n = _fetch_one(href, root, target, opener, chunk)
                    out.append((target, href, n, "ok"))
                except Exception as exc:  # a failed transfer is reported, not fatal
                    out.append((target, href, None, f"error: {exc}"))
            yield pd.DataFrame(out, columns=["target", "href", "bytes", "status"])

    tasks = parallelism or 4 * rows.sparkSession.sparkContext.defaultParallelism
    dealt = rows.repartition(tasks, "target").sortWithinPartitions("target", *order)
    return dealt.select("target", "href").mapInPandas(run, FETCH_STATUS)


def fetch_and_record(rows: DataFrame, root: str, status_path: str, opener: Opener | None = None,
                     parallelism: int | None = None, order: tuple[str, ...] = ()) -> DataFrame:
    """Fetch all rows once, store the status table at ``status_path`` and return it.

    Storing the status is the single action that runs the transfers, so every row is fetched
    exactly once per run however the status is queried afterwards.
    """
    fetch_manifest(rows, root, opener, parallelism, order).write.mode("overwrite").parquet(status_path)
    return rows.sparkSession.read.schema(FETCH_STATUS).parquet(status_path)


def copy_tree_listing(root: str) -> list[tuple[str, int]]:
    """(relative path, size) of every file under a local landing root; for small checks."""
    local = _local_root(root)
    out = []
    for folder, _, names in os.walk(local):
        for name in names:
            full = os.path.join(folder, name)
            out.append((os.path.relpath(full, local), os.path.getsize(full)))
    return sorted(out)

