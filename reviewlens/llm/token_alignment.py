"""Which tokens of two tokenizers cover the same text.

Tokenizer A is a byte-level BPE that encodes a blank and the text, B a SentencePiece model that
puts the blank there itself, so both spell the same bytes. Byte offsets at which tokens of both end
cut the two id lists into groups, and every A token is linked to every B token of its group. Such
links carry embeddings or teacher probabilities over from one vocabulary to the other; how many
documents hold a link tells which B token usually stands for an A token.

B's end offsets are kept in a dictionary from offset to token, in which A's offsets are looked up in
order: the keys that both lists have, whatever lies between them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reviewlens.llm.text_hash import text_blocks
from reviewlens.session import map_batches, store

#: Pairs of ids whose counts are sent to every executor, about 100 MB there; beyond it the counts
#: are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
#: Links written out at once, which bounds the memory that a text with huge groups takes.
LINKS_AT_ONCE = 1 << 20

#: Where a byte-level vocabulary splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space are more than the faster encoder's splitting can take.
LONG_RUN = re.compile(r"\s{2000}")


def byte_alphabet() -> dict[str, int]:
    """The character by which a byte-level vocabulary writes each byte.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def byte_level_encoding(file: str) -> tiktoken.Encoding:
    """The BPE of a ``tokenizer.json`` whose ids follow the order of its merges, in a faster encoder.

    Special tokens are left out, so their strings in a text are ordinary text.
    """
    with open(file, encoding="utf-8") as source:
        model = json.load(source)
    special, vocabulary, spelled = {token["content"] for token in model["added_tokens"]}, model["model"]["vocab"], byte_alphabet()
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids in {file} don't follow the order of its merges")
    ranks = {bytes(spelled[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


class Digits:
    """Writes many numbers at once, each with a mark behind it."""

    def __init__(self, count: int) -> None:
        texts = [str(i).encode() for i in range(count)]
        self.width = len(texts[-1]) + 1
        self.table = np.frombuffer(b"".join(text.ljust(self.width) for text in texts), np.uint8).reshape(count, self.width)
        self.sizes = np.array([len(text) for text in texts])

    def write(self, numbers: np.ndarray, marks: np.ndarray) -> bytes:
        letters, sizes = self.table[numbers], self.sizes[numbers]
        letters[np.arange(len(numbers)), sizes] = marks
        return letters[np.arange(self.width) <= sizes[:, None]].tobytes()[:-1]


class Aligner:
    """Aligns the tokens of two tokenizers in whole texts."""

    def __init__(self, file_a: str, file_b: str) -> None:
        self.file_a, self.a, self.b = file_a, byte_level_encoding(file_a), SentencePieceProcessor(model_file=file_b)
        self.sizes_a = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        pieces = enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        self.bytes_b = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]
        self.sizes_b = np.array(list(map(len, self.bytes_b)))
        self.digits = Digits(max(self.a.n_vocab, len(self.bytes_b)))

    def encode_a(self, text: str) -> list[int]:
        if not LONG_RUN.search(text):
            return self.a.encode_ordinary(text)
        slower = Tokenizer.from_file(self.file_a)
        slower.encode_special_tokens = True
        return slower.encode(text, add_special_tokens=False).ids

    def align(self, text: str) -> tuple[int, int, int, bytes, np.ndarray, np.ndarray]:
        """A tokens, B tokens, groups, the groups as text, distinct linked pairs and how often each is
        linked; zeros where a tokenizer doesn't spell the text."""
        spaced, nothing = " " + text, np.zeros(0, np.int64)
        if not text:
            return 0, 0, 0, b"", nothing, nothing
        ids_a, ids_b = self.encode_a(spaced), self.b.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, ids_b)) != spaced.encode():  # A can spell every text
            return 0, 0, 0, b"", nothing, nothing
        ids = tuple(np.fromiter(some, np.int64, len(some)) for some in (ids_a, ids_b))
        highs = shared_ends(self.sizes_a[ids[0]], self.sizes_b[ids[1]])
        return len(ids_a), len(ids_b), len(highs[0]), self._written(ids, highs), *linked_pairs(ids, highs)

    def _written(self, ids: tuple[np.ndarray, np.ndarray], highs: tuple[np.ndarray, np.ndarray]) -> bytes:
        """The groups in order: ``5,6|9;7|10,11``."""
        (ids_a, ids_b), (high_a, high_b) = ids, highs
        numbers, marks = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
        # Each A token stands behind the B tokens of earlier groups, each B token behind the A tokens of its own.
        size_a, size_b = _steps(high_a), _steps(high_b)
        numbers[np.arange(len(ids_a)) + np.repeat(high_b - size_b, size_a)] = ids_a
        numbers[np.arange(len(ids_b)) + np.repeat(high_a, size_b)] = ids_b
        marks[high_a + high_b - size_b - 1] = ord("|")
        marks[high_a + high_b - 1] = ord(";")
        return self.digits.write(numbers, marks)


def shared_ends(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list stand before each byte offset at which tokens of both end."""
    ends_a, ends_b = np.cumsum(sizes_a).tolist(), np.cumsum(sizes_b).tolist()
    tokens_b = dict(zip(ends_b, range(1, len(ends_b) + 1), strict=True))
    before_b = np.fromiter(map(tokens_b.get, ends_a, repeat(0)), np.int64, len(ends_a))
    shared = np.flatnonzero(before_b)
    return shared + 1, before_b[shared]


def _steps(highs: np.ndarray) -> np.ndarray:
    """By how much each value exceeds the one before it."""
    steps = highs.copy()
    steps[1:] -= highs[:-1]
    return steps


def linked_pairs(ids: tuple[np.ndarray, np.ndarray], highs: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Link every A token to every B token of its group: distinct pairs and how often each is linked."""
    size_a, size_b = map(_steps, highs)
    low_a, low_b, links = highs[0] - size_a, highs[1] - size_b, size_a * size_b
    after = np.cumsum(links)
    found = []
    for low in range(0, int(after[-1]), LINKS_AT_ONCE):
        high = min(low + LINKS_AT_ONCE, int(after[-1]))
        group = np.repeat(np.arange(len(links)), np.clip(after, low, high) - np.clip(after - links, low, high))
        a, b = np.divmod(np.arange(low, high) - (after - links)[group], size_b[group])
        found.append(np.unique(ids[0][low_a[group] + a] << 32 | ids[1][low_b[group] + b], return_counts=True))
    if len(found) == 1:
        return found[0]
    pairs, place = np.unique(np.concatenate([pairs for pairs, _ in found]), return_inverse=True)
    return pairs, np.bincount(place, np.concatenate([times for _, times in found]), len(pairs)).astype(np.int64)


#: One aligner per Python worker and pair of tokenizers.
_aligners: dict[tuple[str, str], Aligner] = {}


def align_tokens(docs: DataFrame, file_a: str, file_b: str, digest: bool = False) -> DataFrame:
    """``doc_id, text`` to ``doc_id, n_a, n_b, n_groups, groups, pairs, times``, one row per row.

    ``groups`` lists A and B ids in order, such as ``5,6|9;7|10,11``. ``pairs`` holds each distinct
    linked pair once, as ``(A id << 32) + B id``, and ``times`` how often its tokens are linked.
    Texts that are null or empty, or that a tokenizer changes, have no tokens: zeros and empty
    lists. Texts of any length are aligned whole. With ``digest``, ``groups`` is the SHA-256 of that list
    instead, which is far shorter than the text; without tokens it is empty either way.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file_a, file_b)
        if files not in _aligners:
            _aligners[files] = Aligner(*files)
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                n_a, n_b, n_groups, groups, pairs, times = zip(*map(_aligners[files].align, texts.to_pylist()), strict=True)
                starts = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                said = [hashlib.sha256(some).hexdigest() if some else "" for some in groups] if digest else [some.decode() for some in groups]
                lists = (pa.ListArray.from_arrays(starts, np.concatenate(values)) for values in (pairs, times))
                yield pa.record_batch([batch["doc_id"].slice(first, len(texts)), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)),
                                       pa.array(said, pa.string()), *lists],
                                      names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, "
                       "pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n_docs, best``: in how many documents a pair is linked, and whether no other pair
    with the same A id is linked in more. There are at most as many rows as pairs of ids."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(same_a))


def rate_alignment(docs: DataFrame, file_a: str | None = None, file_b: str | None = None) -> DataFrame:
    """Align every text and say how usual its links are in the whole corpus.

    Per document: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is linked in as many documents as any of its A id), ``count_sum`` (over all
    links, the number of documents with the pair) and ``groups_sha256`` (of ``groups`` as in
    :func:`align_tokens`; empty without tokens). Repeated rows count as documents of their own.
    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    file_a, file_b = file_a or os.path.join(folder, "byte_bpe_50k.json"), file_b or os.path.join(folder, "piece_bpe_32k.model")
    about = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    aligned = store(align_tokens(docs, file_a, file_b, digest=True).withColumnRenamed("groups", "groups_sha256")
                    .withColumn("row", F.monotonically_increasing_id()).select(*about, "pairs", "times"), "aligned")
    counts = store(pair_counts(aligned), "pair-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select(*about, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select(*about, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return (links.join(counts, "pair", "left").groupBy(*about)
            .agg(total("times").alias("n_links"), total(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                 total(F.col("times") * F.col("n_docs")).alias("count_sum"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def align_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rate the alignment of every text of the ``documents`` table."""
    return rate_alignment(spark.read.parquet(f"{root}/documents.parquet"))
