"""Near-duplicate documents by an exact Jaccard join on word shingles.

Equal sets of shingles are one class from the start. Two similar sets must share a shingle among
the first quarter of each in a common order, so classes meet where they share one of those; the
order puts frequent shingles last, by a count sketch of the whole corpus, so passages that many
documents quote seldom bring documents together. Where classes meet, a T-occurrence search over
inverted lists finds those that share enough shingles: short lists are merged, and the long ones
are only probed for what the short ones leave (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reviewlens.llm.groups import by_task, comparison_tasks, connected, local_roots, task_tables
from reviewlens.llm.text_hash import hash_words, mix, shingle_sets, spaced_word_bytes, text_blocks
from reviewlens.session import map_batches, store

SHINGLE_WORDS = 5
#: Similarity in hundredths: 100 * shared >= SIMILAR * all.
SIMILAR = 75
#: Counters of the frequency sketch and how many of them one row carries.
SKETCH_BITS, SKETCH_ROW = 19, 1024
#: Classes that one search compares at most; larger groups are searched block by block.
SEARCH_CLASSES = 512
#: Weight of a probe against a merge step when lists are divided.
DIVIDE = 0.05


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """Blocks of rows with their shingle sets and the classes that equal sets share."""
    for low, texts in text_blocks(batch["text"]):
        sets = shingle_sets(hash_words(texts, spaced_word_bytes(), True), words)
        totals = np.array([[s.sum(), len(s)] for s in sets], np.uint64).reshape(-1, 2)
        yield low, sets, mix(mix(totals[:, 0]) + totals[:, 1]).view(np.int64)


def parity_bits(found: np.ndarray) -> bytes:
    """For each slot of the hash range, whether a set has an odd number of shingles there.

    Two such strings differ in no more bits than the sets differ in shingles, which bounds what
    the sets can share. There are about as many slots as shingles.
    """
    slots = max(64, 1 << max(len(found) - 1, 0).bit_length())
    odd = np.bincount((found >> np.uint64(8)).astype(np.int64) & (slots - 1), minlength=slots) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def profile(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, class, parity`` per document, and rows of ``slot, counts``: the frequency sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for low, sets, classes in _sets(batch, words):
                every = np.concatenate(sets)
                sketch += np.bincount((every >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(sketch))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(low, len(sets)), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "class": classes, "parity": pa.array([parity_bits(s) for s in sets], pa.binary()), "slot": pa.nulls(len(sets), pa.int32()), "counts": pa.nulls(len(sets), pa.binary())})
        rows = [row.astype(np.uint32).tobytes() for row in sketch.reshape(-1, SKETCH_ROW)] if sketch.any() else []
        yield pa.record_batch({
            "doc_id": pa.nulls(len(rows), id_type), "n_shingles": pa.nulls(len(rows), pa.int64()), "class": pa.nulls(len(rows), pa.int64()),
            "parity": pa.nulls(len(rows), pa.binary()), "slot": pa.array(range(len(rows)), pa.int32()), "counts": pa.array(rows, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_shingles long, class long, parity binary, slot int, counts binary")


def frequency_ranks(sketch: DataFrame) -> np.ndarray:
    """Add up the sketches of all tasks: half powers of two above the average counter, as bytes.

    The result has a fixed size, whatever the corpus. Coarse ranks leave shingles of common
    frequency in the order of their hashes.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, counts in zip(batch["slot"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[slot] = sums.get(slot, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.record_batch({"slot": pa.array(sums, pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    total = np.zeros((1 << SKETCH_BITS) // SKETCH_ROW * SKETCH_ROW, np.int64).reshape(-1, SKETCH_ROW)
    for slot, counts in map_batches(sketch.repartition("slot"), add, "slot int, counts binary").collect():
        total[slot] = np.frombuffer(counts, np.int64)
    return np.floor(2 * np.log2(np.maximum(total.ravel() / max(total.mean(), 1), 1))).astype(np.uint8)


def meeting_places(docs: DataFrame, ranks: np.ndarray, words: int) -> DataFrame:
    """``shingle, size, class`` for the shingles at which a class can meet a similar one."""
    known = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, sets, classes in _sets(batch, words):
                shingles, sizes = [], []
                for found, code in zip(sets, classes.tolist(), strict=True):
                    count = 0
                    if code not in seen and len(found):
                        seen.add(code)
                        count = len(found) - -(-SIMILAR * len(found) // 100) + 1
                        rank = known.value[(found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                        shingles.append(found[np.argsort(rank, kind="stable")[:count]])
                    sizes.append(count)
                if shingles:
                    yield pa.record_batch({
                        "shingle": np.concatenate(shingles).view(np.int64), "class": np.repeat(classes, sizes),
                        "size": np.repeat(np.array([len(s) for s in sets], np.int32), sizes)})

    return map_batches(docs.select("text"), run, "shingle long, class long, size int")


def gather(places: DataFrame) -> DataFrame:
    """``pivot, class``: classes that meet at a shingle, named by the smallest of them.

    At a shingle the classes are read in order of size. A class whose size is too far above the
    one before starts a new group, as no later one can be similar to an earlier one. Documents
    that quote the same passage meet at many shingles but form one group, not one for each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = pivot = None
        for batch in batches:
            shingle, size, class_ = (batch[name].to_numpy() for name in ("shingle", "size", "class"))
            new = np.ones(len(shingle), bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (100 * size[:-1].astype(np.int64) < SIMILAR * size[1:].astype(np.int64))
            if last is not None:
                new[0] = shingle[0] != last[0] or 100 * last[1] < SIMILAR * int(size[0])
            starts = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            pivots = np.where(group >= 0, class_[starts[np.maximum(group, 0)]] if len(starts) else pivot, pivot or 0)
            last, pivot = (int(shingle[-1]), int(size[-1])), int(pivots[-1])
            meets = pivots != class_
            pairs = np.unique(np.stack([pivots[meets], class_[meets]], axis=1), axis=0)
            yield pa.record_batch({"pivot": np.ascontiguousarray(pairs[:, 0]), "class": np.ascontiguousarray(pairs[:, 1])})

    met = map_batches(places.repartition("shingle").sortWithinPartitions("shingle", "size", "class"), run, "pivot long, class long")
    met = store(met.distinct(), "meeting-classes")
    return met.union(met.select("pivot", F.col("pivot").alias("class")).distinct())


def search(sets: list[np.ndarray], blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of similar sets (sorted and distinct), as two arrays of positions.

    Only pairs from different ``blocks`` count if those are given.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    values, lists = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owners = np.repeat(np.arange(len(order)), sizes)
    postings = owners[np.argsort(lists, kind="stable")]
    ends = np.cumsum(np.bincount(lists, minlength=len(values)))
    lengths = np.diff(ends, prepend=0)
    places = np.split(lists, np.cumsum(sizes)[:-1])
    left, right = [], []
    for query, own in enumerate(places):
        size = int(sizes[query])
        last = int(np.searchsorted(sizes, 100 * size // SIMILAR, "right"))
        own = own[lengths[own] > 1]
        # A set at least as large shares at least this many shingles if it is similar.
        least = -(-2 * SIMILAR * size // (100 + SIMILAR))
        if last - query < 2 or len(own) < least:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        longest = int(lengths[own[-1]])
        skipped = min(int(least / (DIVIDE * np.log2(longest + 1) + 1)), least - 1) if longest > 64 else 0
        short, long = own[:len(own) - skipped], own[len(own) - skipped:]
        steps = lengths[short]
        merged = postings[np.arange(steps.sum()) + np.repeat(ends[short] - np.cumsum(steps), steps)]
        shared = np.bincount(merged, minlength=len(sets))
        found = np.flatnonzero(shared[query + 1:last] >= max(least - skipped, 1)) + query + 1
        for one in long.tolist():
            if not len(found):
                break
            posting = postings[ends[one] - lengths[one]:ends[one]]
            probe = np.minimum(np.searchsorted(posting, found), len(posting) - 1)
            shared[found] += posting[probe] == found
        found = found[(100 + SIMILAR) * shared[found] >= SIMILAR * (size + sizes[found])]
        left.append(np.full(len(found), query))
        right.append(found)
    pairs = (order[np.concatenate(x)] if left else np.zeros(0, np.int64) for x in (left, right))
    left, right = pairs
    if blocks is not None:
        apart = blocks[left] != blocks[right]
        left, right = left[apart], right[apart]
    return left, right


def possible_partners(sizes: np.ndarray, parities: list[bytes], blocks: np.ndarray | None = None) -> np.ndarray:
    """Whether each set can be similar to another one, judged by sizes and parity bits alone.

    Longer strings are folded to the length of shorter ones, which keeps the bound.
    """
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order].astype(np.int64)
    bits = [np.frombuffer(parities[i], np.uint64) for i in order]
    levels = np.array([len(b) for b in bits])
    possible, folded = np.zeros(len(sizes), bool), {}
    for query, size in enumerate(sizes.tolist()):
        last = int(np.searchsorted(sizes, 100 * size // SIMILAR, "right"))
        if last - query < 2:
            continue
        level = int(levels[query])
        if level not in folded:
            end = int(np.searchsorted(levels, 2 * level, "right"))
            folded[level] = query, np.stack([np.bitwise_xor.reduce(b.reshape(-1, level), axis=0) for b in bits[query:end]])
        start, matrix = folded[level]
        differ = np.bitwise_count(matrix[query + 1 - start:last - start] ^ matrix[query - start]).sum(axis=1, dtype=np.int64)
        both = size + sizes[query + 1:last]
        near = (100 + SIMILAR) * (both - differ) >= 2 * SIMILAR * both
        if blocks is not None:
            near &= blocks[order[query + 1:last]] != blocks[order[query]]
        possible[query + 1:last] |= near
        possible[query] |= near.any()
    result = np.zeros(len(sizes), bool)
    result[order] = possible
    return result


def narrow(members: DataFrame, parities: DataFrame) -> DataFrame:
    """Keep the members of each group that can be similar to another one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in task_tables(batches):
            if table.num_rows > 1:
                blocks = table["block"].to_numpy() if table["across"][0].as_py() else None
                kept = possible_partners(table["n_shingles"].to_numpy(), table["parity"].to_pylist(), blocks)
                if kept.any():
                    some = table.select(["pivot", "class"]).filter(pa.array(kept)).combine_chunks()
                    yield from some.to_batches()

    tasks = comparison_tasks(members, "pivot", "class", SEARCH_CLASSES).join(parities, F.col("class") == F.col("node"))
    return map_batches(by_task(tasks.select("task", "pivot", "class", "block", "across", "n_shingles", "parity")), run,
                       "pivot long, class long").distinct()


def class_filter(classes: DataFrame) -> np.ndarray:
    """A bit for each of 2 ** 24 slots of the class ids: set where ``class`` occurs."""
    slot = F.shiftrightunsigned("class", 40) + 1  # positions count from 1
    bits = np.zeros(1 << 24, bool)
    for bucket, packed in classes.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
        bits[(bucket - 1) * 32768:bucket * 32768] = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
    return bits


def similar_classes(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``low, high``: links that join every group's similar classes (not all pairs of them)."""
    known = docs.sparkSession.sparkContext.broadcast(np.packbits(class_filter(members)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        wanted = np.unpackbits(known.value).astype(bool)
        for batch in batches:
            for _, sets, classes in _sets(batch, words):
                listed = np.flatnonzero(wanted[(classes.view(np.uint64) >> np.uint64(40)).astype(np.int64)])
                first = [i for i in listed.tolist() if len(sets[i]) and not ((code := int(classes[i])) in seen or seen.add(code))]
                # Six bytes of each hash keep their order and tell shingles apart within a search.
                yield pa.record_batch({"node": classes[first], "shingles": pa.array(
                    [sets[i].view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for i in first], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in task_tables(batches):
            nodes = table["class"].to_numpy()
            sets = []
            for packed in table["shingles"].to_pylist():
                wide = np.zeros((len(packed) // 6, 8), np.uint8)
                wide[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
                sets.append(np.unique(wide.view(np.uint64).ravel()))
            left, right = search(sets, table["block"].to_numpy() if table["across"][0].as_py() else None)
            roots = local_roots(len(nodes), left, right)
            linked = np.flatnonzero(roots != np.arange(len(nodes)))
            if len(linked):
                yield pa.record_batch({"low": nodes[roots[linked]], "high": nodes[linked]})

    sets = map_batches(docs.select("text"), run, "node long, shingles binary").dropDuplicates(["node"])
    tasks = comparison_tasks(members, "pivot", "class", SEARCH_CLASSES).join(sets, F.col("class") == F.col("node"))
    return map_batches(by_task(tasks.select("task", "class", "block", "across", "shingles")), compare, "low long, high long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text`` to ``doc_id, n_shingles, component_id``.

    Words are runs of anything but ASCII white space, with ASCII letters in lower case. A text
    of fewer than ``words`` words has its whole sequence as one shingle. ``component_id`` is the
    smallest doc_id among the documents that links lead to, itself included. Null and empty texts
    have no shingles and stay alone. Rows that share a doc_id are compared like any others.
    """
    profiles = store(profile(docs, words), "shingle-profiles")
    ranks = frequency_ranks(profiles.where("slot is not null").select("slot", "counts"))
    rows = profiles.where("slot is null").select("doc_id", "n_shingles", "class", "parity")
    parities = rows.groupBy("class").agg(F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity")).withColumnRenamed("class", "node")
    members = store(narrow(gather(meeting_places(docs, ranks, words)), parities), "search-groups")
    roots = connected(store(similar_classes(docs, members, words), "similar-classes"))
    classes = rows.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    named = classes.join(roots, F.col("class") == F.col("node"), "left").withColumn("root", F.coalesce("root", "class"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = store(named.select("class", "root").join(least, "root").select(F.col("class").alias("node"), "component_id"), "duplicate-classes")
    return (rows.drop("parity").join(named, (F.col("class") == F.col("node")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
