"""Find and remove benchmark passages in training documents.

The word windows of the benchmark are hashed into a small index that every task holds. Tasks
slide over each document's words, look the window hashes up and compare the words of every hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.llm.text_hash import (
    Words, alphanumeric_word_bytes, hash_words, text_blocks, window_hashes, window_starts)
from reviewlens.session import map_batches

WINDOW = 10
#: Characters of benchmark text in one broadcast index. A larger benchmark is cut into several
#: indexes, which scan the documents one after the other.
INDEX_CHARACTERS = 20_000_000
_FILTER_BITS = 22
_FOUND = "n_words long, spans array<struct<first:int,last:int,start:int,length:int>>, items array<string>"


@dataclass
class WindowIndex:
    """Windows of one length: sorted hashes, and for each the window's words and its items."""

    length: int
    hashes: np.ndarray
    windows: list[tuple[str, ...]]
    items: list[set[str]]
    filter: np.ndarray

    def lookup(self, words: Words) -> Iterator[tuple[int, set[str]]]:
        """First word and items of every window of the index that occurs in a row of ``words``."""
        starts = window_starts(words.first, self.length)
        hashes = window_hashes(words.hashes, self.length)[starts]
        maybe = self.filter[hashes >> np.uint64(64 - _FILTER_BITS)]
        starts, hashes = starts[maybe], hashes[maybe]
        places = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        same = self.hashes[places] == hashes
        for start, place in zip(starts[same].tolist(), places[same].tolist(), strict=True):
            if folded(words, start, self.length) == self.windows[place]:
                yield start, self.items[place]


def folded(words: Words, start: int, length: int) -> tuple[str, ...]:
    """Words with ASCII letters in lower case."""
    return tuple(words.data[words.starts[i]:words.ends[i]].tobytes().lower().decode() for i in range(start, start + length))


def index_windows(items: list[tuple[str, str]], window: int = WINDOW) -> list[WindowIndex]:
    """Index ``(item id, text)`` pairs by window length: an item shorter than ``window`` words,
    but not empty, is one window of its own length."""
    found: dict[int, dict[int, tuple[tuple[str, ...], set[str]]]] = {}
    table = alphanumeric_word_bytes()
    for low, texts in text_blocks(pa.array([text for _, text in items], pa.string())):
        words = hash_words(texts, table, True)
        for row, (first, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            length = min(window, end - first)
            if length:
                for start, code in enumerate(window_hashes(words.hashes[first:end], length).tolist(), first):
                    known = found.setdefault(length, {}).setdefault(code, (folded(words, start, length), set()))
                    known[1].add(items[low + row][0])
    indexes = []
    for length, windows in found.items():
        hashes = np.array(sorted(windows), np.uint64)
        filter_ = np.zeros(1 << _FILTER_BITS, bool)
        filter_[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        texts, owners = zip(*(windows[code] for code in hashes.tolist()), strict=True)
        indexes.append(WindowIndex(length, hashes, list(texts), list(owners), filter_))
    return indexes


def _scan(docs: DataFrame, index: Broadcast, keep: list[str], first: bool) -> DataFrame:
    """Add what ``index`` finds to ``docs``, which hold earlier findings unless this is the first scan."""
    schema = StructType([docs.schema[name] for name in keep])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = alphanumeric_word_bytes()
        for batch in batches:
            for low, texts in text_blocks(batch["text"]):
                words = hash_words(texts, table, True)
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                items: list[set[str]] = [set() for _ in range(len(texts))]
                spans: list[list[dict]] = [[] for _ in range(len(texts))]
                if not first:
                    for row, (old, ids) in enumerate(zip(batch["spans"].slice(low, len(texts)).to_pylist(),
                                                         batch["items"].slice(low, len(texts)).to_pylist(), strict=True)):
                        items[row].update(ids)
                        for span in old:
                            np.add.at(cover, words.first[row] + np.array([span["first"], span["last"] + 1]), [1, -1])
                for part in index.value:
                    for start, ids in part.lookup(words):
                        cover[start] += 1
                        cover[start + part.length] -= 1
                        items[int(np.searchsorted(words.first, start, "right")) - 1].update(ids)
                hit = np.cumsum(cover[:-1]) > 0
                # Rows touch in the block, so a span also ends where its row does.
                begin, end = hit.copy(), hit.copy()
                begin[1:] &= ~hit[:-1]
                end[:-1] &= ~hit[1:]
                edges = words.first[1:-1][(words.first[1:-1] > 0) & (words.first[1:-1] < len(hit))]
                begin[edges] |= hit[edges]
                end[edges - 1] |= hit[edges - 1]
                offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
                for a, b in zip(np.flatnonzero(begin).tolist(), np.flatnonzero(end).tolist(), strict=True):
                    row = int(np.searchsorted(words.first, a, "right")) - 1
                    from_, to = (words.data[x:y].tobytes().decode() for x, y in (
                        (offsets[row] - offsets[0], words.starts[a]), (words.starts[a], words.ends[b])))
                    spans[row].append({"first": a - int(words.first[row]), "last": b - int(words.first[row]),
                                       "start": len(from_) + 1, "length": len(to)})
                kept = batch.slice(low, len(texts)).select(keep)
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(words.counts()), pa.array(spans, span_type), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    names=[*keep, "n_words", "spans", "items"])

    span_type = pa.list_(pa.struct({name: pa.int32() for name in ("first", "last", "start", "length")}))
    return map_batches(docs, scan, StructType([*schema.fields, *StructType.fromDDL(_FOUND).fields]))


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Documents with the benchmark passages that they hold.

    Words are runs of letters, digits and non-ASCII characters; case of ASCII letters does not
    count. To the columns in ``keep`` (by default all) this adds ``n_words``, ``spans`` (number of
    the first and last word and the place in the text, in characters) and ``items`` (sorted ids
    of benchmark items with an occurring window). Null and empty texts have no words. An empty
    benchmark finds nothing. Columns of the added names that are there already are replaced.
    """
    keep = [name for name in keep or docs.columns if name not in ("n_words", "spans", "items")]
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = size // INDEX_CHARACTERS + 1
    needed = [*keep, *({"text"} - set(keep))]
    found = docs.select(*needed)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(index_windows([tuple(row) for row in part]))
        found = _scan(found, index, keep if block == blocks - 1 else needed, first=block == 0)
    return found


def remove_documents(found: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return found.where(F.size("spans") == 0).drop("n_words", "spans", "items")


def remove_passages(found: DataFrame) -> DataFrame:
    """Cut the passages out of the texts and keep the rest of each document."""
    starts = F.concat(F.array(F.lit(1)), F.transform("spans", lambda s: s["start"] + s["length"]))
    ends = F.concat(F.col("spans.start"), F.array(F.char_length("text") + 1))
    rest = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substr("text", a, b - a)), "")
    return found.withColumn("text", F.when(F.size("spans") > 0, rest).otherwise(F.col("text"))).drop("n_words", "spans", "items")


def report_contamination(spark: SparkSession, root: str) -> DataFrame:
    """What each of the ``documents`` shares with ``benchmark``."""
    found = find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"), ["doc_id"])
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))
