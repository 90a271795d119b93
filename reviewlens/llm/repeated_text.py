"""Remove long passages that stood in the corpus before.

A passage repeats if 20 words in a row also start at an earlier place. Every window of 20 words
names its least 8-word gram as its anchor; equal windows have equal anchors, and neighbouring
windows mostly share one. So only anchors are counted over the corpus, and only windows at anchors
that occur again are compared: those at one anchor meet in corpus order, and the first of equal
windows stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.text_hash import Words, hash_words, spaced_word_bytes, text_blocks, window_hashes, window_starts
from reviewlens.session import map_batches, store

WINDOW, GRAM = 20, 8
#: Slots of the filter of repeated anchors. Anchors that share a slot cost work, not correctness.
FILTER_BITS = 26


def anchored_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows in runs that share an anchor: the anchor's hash, the run's first window and its length."""
    starts = window_starts(words.first, WINDOW)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    grams = window_hashes(words.hashes, GRAM)
    least, place = grams[starts], starts.copy()
    for step in range(1, WINDOW - GRAM + 1):
        other = grams[starts + step]
        smaller = other < least
        np.copyto(least, other, where=smaller)
        np.copyto(place, starts + step, where=smaller)
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    return least[new], starts[new], np.diff(new, append=len(starts))


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """Filter of a fixed size that is set for every anchor that occurs more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch["text"]):
                anchors, counts = np.unique(anchored_runs(hash_words(texts, spaced_word_bytes(), False))[0], return_counts=True)
                yield pa.record_batch({"anchor": anchors.view(np.int64), "n": counts})

    slot = F.shiftrightunsigned("anchor", 64 - FILTER_BITS) + 1  # positions count from 1
    again = map_batches(docs.select("text"), run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, packed in again.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
        bits[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(packed, np.uint8)
    return bits


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, version, starts``: first words of windows that stood earlier, as packed int32."""
    known = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for batch in batches:
            for low, texts in text_blocks(batch["text"]):
                words = hash_words(texts, spaced_word_bytes(), False)
                anchors, first, lengths = anchored_runs(words)
                slots = (anchors >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                some = np.flatnonzero(bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)
                # Of equal windows in this block only the first can be the corpus's first. The others
                # are settled here, so a passage that very many documents share moves once a block.
                runs = np.repeat(np.arange(len(some)), lengths[some])
                starts = np.arange(len(runs)) + np.repeat(first[some] - np.cumsum(lengths[some]) + lengths[some], lengths[some])
                windows = window_hashes(words.hashes, WINDOW)[starts] if len(starts) else np.zeros(0, np.uint64)
                rows = np.searchsorted(words.first, starts, "right") - 1
                starts = (starts - words.first[rows]).astype(np.int32)
                ids, versions = (batch[name].slice(low, len(texts)).to_pylist() for name in ("doc_id", "version"))
                keys = [(doc_id is not None, doc_id or 0, version) for doc_id, version in zip(ids, versions, strict=True)]
                ranks = {key: rank for rank, key in enumerate(sorted(set(keys)))}
                place = np.array([ranks[key] for key in keys], np.int64)[rows] << 32 | starts
                order = np.lexsort((place, windows))
                head = np.flatnonzero(np.concatenate([[True], windows[order][1:] != windows[order][:-1]])) if len(order) else order
                earliest = np.empty_like(place)
                earliest[order] = np.repeat(place[order][head], np.diff(head, append=len(order)))
                settled = place != earliest
                for group, anchor, chosen in ((runs, anchors[some].view(np.int64), ~settled), (rows, np.array(versions, np.int64), settled)):
                    chosen = np.flatnonzero(chosen)
                    edges = np.flatnonzero(np.diff(group[chosen], prepend=-1))
                    ends = np.append(edges[1:], len(chosen))[:len(edges)]
                    heads = chosen[edges]
                    parts = [(starts[chosen[x:y]].tobytes(), windows[chosen[x:y]].tobytes()) for x, y in zip(edges.tolist(), ends.tolist(), strict=True)]
                    where = pa.array(low + rows[heads])
                    yield pa.record_batch({
                        "anchor": anchor[group[heads]], "doc_id": batch["doc_id"].take(where), "version": batch["version"].take(where),
                        "start": starts[heads], "starts": pa.array([x for x, _ in parts], pa.binary()),
                        "windows": pa.array([None if group is rows else y for _, y in parts], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen = None, {}
        for batch in batches:
            found, starts = [], []
            columns = (batch[name].to_pylist() for name in ("anchor", "doc_id", "version", "starts", "windows"))
            for row, (code, doc_id, version, places, windows) in enumerate(zip(*columns, strict=True)):
                if windows is None:  # settled before
                    found.append(row)
                    starts.append(places)
                    continue
                if code != anchor:
                    anchor, seen = code, {}
                again = [at for at, window in zip(np.frombuffer(places, np.int32).tolist(), np.frombuffer(windows, np.uint64).tolist(), strict=True)
                         if seen.setdefault(window, (doc_id, version, at)) != (doc_id, version, at)]
                if again:
                    found.append(row)
                    starts.append(np.array(again, np.int32).tobytes())
            some = batch.select(["doc_id", "version"]).take(pa.array(found, pa.int64()))
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(starts, pa.binary())], names=["doc_id", "version", "starts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = map_batches(docs, find, f"anchor long, doc_id {kind}, version long, start int, starts binary, windows binary")
    rows = rows.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "version", "start")
    return map_batches(rows, compare, f"doc_id {kind}, version long, starts binary")


def cut_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` to ``doc_id, n_words, n_removed, kept``: the text without repeated passages.

    Words are runs of anything but ASCII white space, unchanged; ``kept`` joins those left by one
    space. Earlier means a smaller doc_id, or an earlier start in the same document; null ids come
    first. Rows that share a doc_id follow a hash of their text, and rows alike in both count as one
    document. Texts of fewer than 20 words stay whole; null has no words.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    cuts = store(repeated_windows(docs).groupBy(F.col("doc_id").alias("id"), F.col("version").alias("v")).agg(F.collect_list("starts").alias("cuts")), "repeated-windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in text_blocks(batch["text"]):
                counts, removed, kept = [], [], []
                for text, starts in zip(texts.to_pylist(), batch["cuts"].slice(low, len(texts)).to_pylist(), strict=True):
                    words = text.encode().split()
                    keep = np.ones(len(words), bool)
                    if starts:
                        first = np.frombuffer(b"".join(starts), np.int32)
                        edges = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + WINDOW, minlength=len(words) + 1)
                        keep = np.cumsum(edges)[:-1] == 0
                        words = list(compress(words, keep.tolist()))
                    counts.append(len(keep))
                    removed.append(len(keep) - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(low, len(texts)), "n_words": pa.array(counts, pa.int64()),
                                       "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    joined = docs.join(cuts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("v")), "left")
    return map_batches(joined.select("doc_id", "text", "cuts"), cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def cut_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages, as digests."""
    return cut_repeated(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
