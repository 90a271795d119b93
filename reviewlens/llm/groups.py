"""Comparing the members of many groups, some of them very large, and joining what is linked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import store


def comparison_tasks(members: DataFrame, group: str, node: str, limit: int) -> DataFrame:
    """Deal the members of each group out to tasks in which they meet every other member.

    A group of up to ``limit`` members is one task. A larger one is cut into blocks by a hash of
    ``node``, with a task for each pair of blocks. Adds ``task``, ``block`` and ``across``: if
    that is true, only members of different blocks are to be compared.
    """
    large = store(members.groupBy(group).agg(F.count("*").alias("n")).where(F.col("n") > limit)
                  .select(F.col(group).alias("large"), F.ceil(F.col("n") / limit).cast("int").alias("blocks")), "large-groups")
    dealt = (members.join(large, F.col(group) == F.col("large"), "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64(node, F.lit(7)), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.withColumn("task", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("across", F.col("block") != F.col("other")).drop("large", "blocks", "other"))


def by_task(rows: DataFrame) -> DataFrame:
    """Bring the rows of each ``task`` together, one task after the other."""
    return rows.repartition("task").sortWithinPartitions("task")


def task_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each task from a stream sorted by ``task``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        tasks = batch["task"].to_numpy()
        edges = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            if waiting and waiting[0]["task"][0].as_py() != tasks[low]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            if high > low:
                waiting.append(batch.slice(low, high - low))
    if waiting:
        yield pa.Table.from_batches(waiting)


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For members 0 to ``count - 1`` linked in pairs, the smallest member each can reach."""
    roots = np.arange(count)
    while True:
        new = roots.copy()
        np.minimum.at(new, left, roots[right])
        np.minimum.at(new, right, roots[left])
        new = new[new]
        if np.array_equal(new, roots):
            return roots
        roots = new


def connected(edges: DataFrame, most_rounds: int = 100) -> DataFrame:
    """``low, high`` (``long``) to ``node, root``: the smallest node each linked node can reach.

    Rounds of large-star and small-star: every node hands its larger neighbours to the smallest
    one, then the smaller ones, until each component is a star around its smallest node. Hubs are
    reduced before rows move, and each round is stored, so nothing is worked out twice.
    """
    def digest(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())

    pairs = store(edges.where("low != high").select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
                  .distinct(), "links")
    state = digest(pairs)
    for _ in range(most_rounds if state[0] else 0):
        both = pairs.select(F.col("low").alias("u"), F.col("high").alias("v")).union(pairs.select("high", "low"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, F.col("u") == F.col("k")).select(F.col("m").alias("low"), F.col("v").alias("high")).distinct()
        least = large.groupBy(F.col("high").alias("k")).agg(F.min("low").alias("m"))
        small = large.join(least, F.col("high") == F.col("k"))
        pairs = store(small.select("m", F.explode(F.array("low", "high")).alias("v")).where("m != v")
                      .select(F.col("m").alias("low"), F.col("v").alias("high")).distinct(), "stars")
        before, state = state, digest(pairs)
        if before == state:
            break
    else:
        if state[0]:
            raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)
