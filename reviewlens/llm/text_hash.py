"""Vectorised word and shingle hashing over Arrow string columns.

The operators that compare documents by their words run these helpers inside Spark tasks
(``mapInArrow``). A batch's text buffer is hashed with numpy, so no Python object is made per
word. Every hash is a fixed function of the bytes: tasks, reruns and machines agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the memory of a task whatever the batch holds.
BLOCK_BYTES = 2 << 20

_ODD = 0x9E3779B97F4A7C15
_WORD_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_INVERSE = pow(_ODD, -1, 1 << 64)


def spaced_word_bytes() -> np.ndarray:
    """Words are runs of anything but ASCII white space."""
    table = np.ones(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = False
    return table


def alphanumeric_word_bytes() -> np.ndarray:
    """Words are runs of ASCII letters, digits and all non-ASCII characters."""
    table = np.zeros(256, bool)
    for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
        table[low:high] = True
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a fixed bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, BLOCK_BYTES + (1 << 16))
        steps = np.full(size, _ODD, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = _INVERSE
        _inverses = np.cumprod(steps)
    return _powers, _inverses


@dataclass
class Words:
    """The words of some rows: row ``i`` owns ``first[i]`` up to ``first[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def text(self, word: int) -> str:
        return self.data[self.starts[word]:self.ends[word]].tobytes().decode()


def text_blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of whole rows of about ``limit`` bytes: (first row, rows)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, texts.slice(row, end - row)
        row = end


def hash_words(texts: pa.Array, word_bytes: np.ndarray, fold_case: bool) -> Words:
    """Find and hash every word of the rows of one block (see :func:`text_blocks`)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges + 1]
    closes[edges[1:] - 1] = inside[edges[1:]]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return Words(data, np.searchsorted(starts, offsets), starts, ends, hashes)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring words, whatever rows they belong to."""
    count = max(len(hashes) - length + 1, 0)
    total = np.full(count, length, np.uint64)
    for step in range(length):
        total *= _WORD_STEP
        total += hashes[step:step + count]
    return mix(total)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Words at which a window of ``length`` words of one row starts."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    skipped = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first[:-1] - skipped, counts)


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its windows of ``length`` words.

    A row of fewer words has its whole sequence as one shingle; a row without words has none.
    """
    every = window_hashes(words.hashes, length)
    sets = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= length:
            sets.append(np.unique(every[low:high - length + 1]))
        elif high > low:
            sets.append(window_hashes(words.hashes[low:high], high - low))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
