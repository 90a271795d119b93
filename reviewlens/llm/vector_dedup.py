"""Near-duplicate vectors found with spherical-cap filters.

A filter is a direction; a vector passes it if the cosine between them reaches a threshold, that
is, if it lies in the cap around it. Near vectors share caps, others seldom do. Directions are
products of a random code: one short code word for each half of the coordinates. So millions of
directions need few code words, and all filters that a vector passes are decoded from the scores of
its halves without trying every direction. Vectors are joined on filters and each pair is verified
by its cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.groups import by_task, comparison_tasks, connected, local_roots, task_tables
from reviewlens.session import map_batches, store

SIMILAR = 0.93
#: Vectors that share a filter on average; more vectors get more filters.
VECTORS_PER_FILTER = 64
#: Vectors that one task compares at most.
COMPARED = 1000


def filters_passed(vectors: int) -> int:
    """Filters that a vector passes at least, and about 1.5 times as many on average.

    Caps get smaller in larger tables, so near vectors share less of them and need more. In
    simulations of 64 coordinates, two vectors right at the threshold of similarity missed each other
    in 0.0 % of cases among 10,000 and among a million vectors, and in 0.6 % among 100 million.
    """
    return max(20, round(4 * math.log10(max(vectors, 1)) + 4))


class CapFilters:
    """Filter directions for vectors of ``width`` coordinates, the same in every task and run.

    The threshold is where random vectors pass ``least`` filters. A vector in a thinly covered
    direction has a lower one of its own that lets as many through.
    """

    def __init__(self, width: int, vectors: int, seed: int = 7) -> None:
        self.least = filters_passed(vectors)
        words = max(16, math.ceil(math.sqrt(vectors * self.least / VECTORS_PER_FILTER)))
        random = np.random.default_rng(seed)
        self.cut = width // 2
        self.codes = []
        for size in (self.cut, width - self.cut):
            code = random.standard_normal((words, max(size, 1)))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) / math.sqrt(2))
        # The i-th and j-th best words of the halves can only be among the best n products if
        # i * j <= n: the i * j products of words at least as good are no worse.
        best = min(words, self.least)
        self.ranks = np.array([(i, j) for i in range(best) for j in range(best) if (i + 1) * (j + 1) <= self.least]).T
        some = random.standard_normal((300, width))
        scores, _ = self._scored(some / np.linalg.norm(some, axis=1, keepdims=True))
        self.threshold = float(self._own_thresholds(scores).mean())

    def _scored(self, vectors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Scores of each half's code words, best first, and the words in that order."""
        scores, words = [], []
        for half, code in zip((vectors[:, :self.cut], vectors[:, self.cut:]), self.codes, strict=True):
            score = half @ code[:, :half.shape[1]].T
            words.append(np.argsort(-score, axis=1, kind="stable"))
            scores.append(np.take_along_axis(score, words[-1], axis=1))
        return scores, words

    def _own_thresholds(self, scores: list[np.ndarray]) -> np.ndarray:
        """The cosine that ``least`` filters of each vector reach."""
        first, second = self.ranks
        return np.partition(scores[0][:, first] + scores[1][:, second], -self.least, axis=1)[:, -self.least]

    def passed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """All filters that each unit vector passes, in ascending order."""
        scores, words = self._scored(vectors)
        found = []
        # The margin keeps a filter right at the threshold from being lost by rounding.
        for edge, first, second, word, other in zip(np.minimum(self._own_thresholds(scores), self.threshold) - 1e-12, *scores, *words, strict=True):
            reach = np.searchsorted(-second, first - edge, side="right")  # partners of each word of the first half
            starts = np.cumsum(reach) - reach
            partners = np.arange(reach.sum()) - np.repeat(starts, reach)
            found.append(np.sort(np.repeat(word, reach) * len(self.codes[1]) + other[partners]))
        return found


def as_units(column: pa.Array) -> np.ndarray:
    """Vectors of one width as unit vectors in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # keeps squares within range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def pass_filters(classes: DataFrame, width: int, vectors: int) -> DataFrame:
    """A row for each filter that a class passes: ``cap``, the class and all its filters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = CapFilters(width, vectors)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                some = batch.slice(low, 1000)
                caps = filters.passed(as_units(some["embedding"]))
                ends, every = np.cumsum([0, *map(len, caps)]), np.concatenate(caps)
                rows = pa.array(np.repeat(np.arange(len(caps)), np.diff(ends)))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(every))
                yield pa.record_batch({"filter": every, **{c: some[c].take(rows) for c in ("class", "label", "n", "embedding")},
                                       "filters": lists.take(rows)})

    label = classes.schema["label"].dataType.simpleString()
    return (map_batches(classes, run, f"filter long, class long, label {label}, n long, embedding array<float>, filters array<long>")
            .withColumn("cap", F.xxhash64("label", "filter")))


def compare(similar: float):
    """Search function: per task, the vectors' links and a link to the first vector each reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in task_tables(batches):
            table = table.combine_chunks()
            units, nodes = as_units(table["embedding"].combine_chunks()), table["class"].to_numpy()
            near = units @ units.T >= similar
            np.fill_diagonal(near, False)
            if table["across"][0].as_py():
                block = table["block"].to_numpy()
                near &= block[:, None] != block[None, :]
            left, right = np.nonzero(near)
            if not len(left):
                continue
            # A pair that shares several filters counts at the smallest of them.
            lists = table["filters"].combine_chunks()
            owner = np.repeat(np.arange(len(nodes)), lists.value_lengths().to_numpy(zero_copy_only=False))
            every = lists.flatten().to_numpy()
            smaller = every < table["filter"][0].as_py()
            names, places = np.unique(every[smaller], return_inverse=True)
            member = np.zeros((len(nodes), len(names)), np.float32)
            member[owner[smaller], places] = 1
            first = near & (member @ member.T == 0)
            roots = local_roots(len(nodes), left, right)
            yield pa.record_batch({"class": nodes, "links": (first @ table["n"].to_numpy()).astype(np.int64), "root": nodes[roots]})

    return run


def link_vectors(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``vec_id, embedding, label`` to ``vec_id, n_links, component_id, kept``.

    Vectors link if their labels are equal and their cosine in double precision is at least
    ``similar``. ``component_id`` is the smallest vec_id that links lead to. Null labels, null or
    zero vectors and those with null or non-finite components link with nothing. Equal vectors
    are one class, so a vector that occurs very often is compared once. Vectors of different
    length never link.
    """
    size = F.size("embedding")
    sound = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & (size > 0)
             & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding")).withColumn(
        "class", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", "embedding")))
    classes = store(rows.where("class is not null").groupBy("class").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("n"), F.min("vec_id").alias("least"))
        .withColumn("width", size), "vector-classes")
    found = None
    for width, count in classes.groupBy("width").count().collect():
        caps = store(pass_filters(classes.where(F.col("width") == width), width, count), "vector-filters")
        tasks = by_task(comparison_tasks(caps, "cap", "class", COMPARED))
        some = map_batches(tasks, compare(similar), "class long, links long, root long")
        found = some if found is None else found.union(some)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = store(found, "vector-links")
    links = found.groupBy("class").agg(F.sum("links").alias("links")).withColumnRenamed("class", "linked")
    roots = connected(found.select(F.col("root").alias("low"), F.col("class").alias("high")))
    named = (classes.select("class", "n", "least").join(links, F.col("class") == F.col("linked"), "left")
             .join(roots, F.col("class") == F.col("node"), "left").withColumn("root", F.coalesce("root", "class")))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = store(named.join(least, "root").select(F.col("class").alias("node"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                                                   "component_id"), "vector-components")
    return (rows.select("vec_id", "class").join(named, F.col("class") == F.col("node"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links over the whole ``embeddings`` table."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
