"""Session construction and the shared work folder.

Jobs that write intermediate or output tables put them under the cluster's checkpoint folder
(``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``), which on a cluster is shared
storage every executor can reach. Each run takes a fresh sub-folder, so reruns never collide and
nothing has to be deleted.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Applications whose executors already have this package.
_shipped: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reviewlens", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE is on so that small join sides are broadcast only when their measured size is below
    the threshold, skewed shuffle partitions are split and tiny partitions are coalesced.
    Times are handled in UTC.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The checkpoint folder configured for the session, or None when there is none."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The session's checkpoint folder, set here only if none is configured.

    Without a ``fallback`` a local session gets a fresh temporary folder. A cluster session
    must name shared storage itself, because a folder of one machine is lost to the others.
    """
    current = checkpoint_root(spark)
    if current and spark.sparkContext.getCheckpointDir():
        return current
    if not (current or fallback):
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("configure spark.checkpoint.dir with a folder that all executors share")
        fallback = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(current or fallback)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), "reviewlens", f"{job}-{uuid.uuid4().hex[:12]}")


def store(df: DataFrame, job: str = "table") -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back.

    Later steps then neither repeat its work nor depend on executors that may be lost, and
    Spark plans their joins with the stored size.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` for functions of this package.

    The package's modules are sent to the executors once per application, so workers can import
    them wherever they run and keep what a module remembers between tasks.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        root = Path(__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{root.name}.zip"
        with zipfile.ZipFile(archive, "w") as packed:
            for module in sorted(root.rglob("*.py")):
                packed.write(module, module.relative_to(root.parent))
        context.addPyFile(str(archive))
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)
