"""Token ids as Arrow files of equal-length sequences.

Documents are packed end to end, in doc_id order, into rows of a fixed number of token ids. A
file is in Arrow's IPC file format: record batches of ``ids``, ``real`` (false on the padding of
a file's last sequence) and ``last`` (true on the final token of a document), each a fixed-size
list. Mapped into memory, any sequence is reached without copying or scanning:

>>> table = pyarrow.ipc.open_file(pyarrow.memory_map(path))
>>> table.get_batch(i // SEQUENCES_PER_BATCH)["ids"][i % SEQUENCES_PER_BATCH]
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.files import before_part, create, locate, one_task_each
from reviewlens.llm.piece_memory import PieceMemory
from reviewlens.llm.text_hash import text_blocks
from reviewlens.session import map_batches, store, work_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 2
#: Bytes of text pieces and their ids that a Python worker remembers in each of two generations.
REMEMBERED_BYTES = 80 << 20
#: Bytes of text that are cut and encoded at once.
BLOCK_BYTES = 4 << 20

#: A piece without line breaks; such pieces are encoded many at a time, on lines of their own.
LINE = re.compile(r" ?\S+")
LINES_AT_ONCE = 50

_OTHER, _WHITE, _ALPHANUMERIC, _MARK = range(4)
#: The kind of each byte.
_KINDS = bytes(_OTHER if byte >= 0x7F else _ALPHANUMERIC if chr(byte).isalnum() else _MARK if byte > 0x20
               else _WHITE if chr(byte) in " \t\n\v\f\r" else _OTHER for byte in range(256))


def token_starts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 text where the byte-level pre-tokenizer starts a new token, whatever surrounds them.

    They are the first white space after a character that surely is none, the character after a single
    line break or tab, and ASCII marks after letters and digits. Other token starts are left out.
    """
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    white = kinds == _WHITE
    white = np.flatnonzero(white[1:] > white[:-1]) + 1
    last, second, third = data[white - 1], data[white - 2], data[white - 3]
    # White space beyond ASCII is U+0085 and U+00A0, or has three bytes that start with one of these pairs.
    unsure = (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3) & ((second == 0x80) | (second == 0x81) | (second == 0x9A)))
    white = white[(last > 0x20) & ((last < 0x80) | ~unsure)]
    after = white[data[white] != 0x20] + 1
    after = after[after < len(data)]
    first = data[after]
    # No character that starts with one of these bytes is white space.
    text = ((first > 0x20) & (first < 0x7F)) | ((first >= 0xC3) & (first <= 0xDF)) | (first >= 0xE4)
    marks = np.flatnonzero(kinds[1:] == _MARK) + 1
    last, second = data[marks - 1], data[marks - 2]
    # Latin letters U+00C0 to U+00FF, without the signs for times and divided by.
    latin = (second == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
    return np.concatenate([white, after[text], marks[(kinds[marks - 1] == _ALPHANUMERIC) | latin]])


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text once.

    Frequent words make up most of a corpus, so remembering their ids saves most of the work. A block of
    texts is cut and its distinct pieces are found as a column, so no Python object is made per word. A text
    that holds the string of a special token gets that token's id there, unless ``special`` is false.
    """

    def __init__(self, tokenizer_file: str, special: bool = True) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = not special
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()] if special else []
        self.special = "|".join(names)
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.line_break, = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.memory = PieceMemory(REMEMBERED_BYTES)

    def _encode_texts(self, texts: list[str]) -> Iterator[np.ndarray]:
        for low in range(0, len(texts), 1000):
            for found in self.tokenizer.encode_batch_fast(texts[low:low + 1000], add_special_tokens=False):
                yield np.array(found.ids, self.kind)

    def _encode(self, pieces: list[str]) -> Iterator[bytes]:
        special = re.compile(self.special).search if self.special else lambda piece: None
        lines = [piece for piece in pieces if LINE.fullmatch(piece) and not special(piece)]
        found, done = {}, iter(lines)
        for ids in self._encode_texts(["\n".join(lines[low:low + LINES_AT_ONCE]) for low in range(0, len(lines), LINES_AT_ONCE)]):
            text, low = ids.tobytes(), 0
            for high in [*(np.flatnonzero(ids == self.line_break) * self.kind.itemsize).tolist(), len(text)]:
                found[next(done)] = text[low:high]
                low = high + self.kind.itemsize
        others = [piece for piece in pieces if piece not in found]
        found.update(zip(others, (ids.tobytes() for ids in self._encode_texts(others)), strict=True))
        return map(found.__getitem__, pieces)

    def _cut(self, texts: pa.Array, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where pieces start in ``data``, which holds the texts that start at ``rows``."""
        starts = np.zeros(len(data) + 1, bool)
        starts[token_starts(data)] = True
        if self.special:  # special tokens end the text around them, which cutting would miss
            for row in np.flatnonzero(pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False)):
                starts[rows[row]:rows[row + 1]] = False
        starts[rows] = True
        return np.flatnonzero(starts[:-1])

    def encode(self, texts: pa.Array | list[str]) -> list[np.ndarray]:
        """The ids of each text; a column is of large strings without nulls."""
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts
        rows = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if rows[0] == rows[-1]:
            return [np.zeros(0, self.kind)] * len(texts)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[rows[0]:rows[-1]]
        rows = rows - rows[0]
        starts = self._cut(texts, data, rows)
        ends = pa.py_buffer(np.append(starts, len(data)))
        pieces = pa.LargeStringArray.from_buffers(len(starts), ends, pa.py_buffer(data)).dictionary_encode()
        distinct, place = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
        found = list(map(self.memory.known.get, distinct))
        unknown = [piece for piece, ids in zip(distinct, found, strict=True) if ids is None]
        learned = self.memory.learn(unknown, self._encode)
        found = [learned[piece] if ids is None else ids for piece, ids in zip(distinct, found, strict=True)]
        sizes = np.fromiter(map(len, found), np.int32, len(found)) // self.kind.itemsize
        # The ids of each piece are copied from where its distinct text has them.
        counts, lows = sizes[place], (np.cumsum(sizes, dtype=np.int32) - sizes)[place]
        ends = np.cumsum(counts, dtype=np.int32)
        source = np.repeat(lows - ends + counts, counts)
        source += np.arange(len(source), dtype=np.int32)
        ids = np.frombuffer(b"".join(found), self.kind)[source]
        return np.split(ids, np.append(np.int32(0), ends)[np.searchsorted(starts, rows[1:-1])])


#: One encoder per Python worker and tokenizer, so its memory of pieces serves all tasks of the worker.
_encoders: dict[tuple[str, bool], PieceEncoder] = {}


class _SequenceFile:
    """Packs token ids into full sequences and writes them in batches of a fixed size."""

    def __init__(self, sink, length: int, dtype: np.dtype) -> None:
        self.length, self.dtype = length, dtype
        self.ids: list[np.ndarray] = []
        self.last: list[np.ndarray] = []
        self.waiting = 0
        lists = {name: pa.list_(kind, length) for name, kind in
                 (("ids", pa.from_numpy_dtype(dtype)), ("real", pa.bool_()), ("last", pa.bool_()))}
        self.schema = pa.schema(lists)
        self.sink, self.writer = sink, pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        ends = np.zeros(len(ids), bool)
        ends[-1] = True
        self.ids.append(ids.astype(self.dtype))
        self.last.append(ends)
        self.waiting += len(ids)
        if self.waiting >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.length * SEQUENCES_PER_BATCH)

    def _write(self, step: int) -> None:
        ids, last = np.concatenate(self.ids), np.concatenate(self.last)
        whole = len(ids) // step * step
        for low in range(0, whole, step):
            self._batch(ids[low:low + step], last[low:low + step], step)
        self.ids, self.last, self.waiting = [ids[whole:]], [last[whole:]], len(ids) - whole

    def _batch(self, ids: np.ndarray, last: np.ndarray, real: int) -> None:
        columns = (ids, np.arange(len(ids)) < real, last)
        self.writer.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in columns],
            schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            ids, last = np.concatenate(self.ids), np.concatenate(self.last)
            padding = -len(ids) % self.length
            self._batch(np.pad(ids, (0, padding)), np.pad(last, (0, padding)), len(ids))
        self.writer.close()
        self.sink.close()


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID,
                      sequence_length: int = SEQUENCE_LENGTH, special: bool = True) -> DataFrame:
    """Encode ``doc_id, text`` into token files under ``folder`` and return their index.

    The index has one row per document: ``part`` (number of its file in corpus order), ``file``,
    ``row`` (its place in the file), ``doc_id``, ``start`` (ids of all documents before it) and
    ``n_tokens``, which counts the end id. Null text is empty: only its end id is written. Rows
    that share a doc_id follow each other, ordered by a hash of their text. An empty table gives
    an empty index and no file with sequences. With ``special`` false, strings of special tokens in
    a text are ordinary text.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (tokenizer_file, special) not in _encoders:
            _encoders[tokenizer_file, special] = PieceEncoder(tokenizer_file, special)
        encoder = _encoders[tokenizer_file, special]
        top = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        part, file, row = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if file is None:
                name = f"{part:06d}-{uuid.uuid4().hex[:12]}.arrow"
                file = _SequenceFile(create(folder, name), sequence_length,
                                     np.dtype(np.uint16 if top <= 1 << 16 else np.uint32))
            lengths = []
            for _, texts in text_blocks(batch["text"], BLOCK_BYTES):
                for ids in encoder.encode(texts):
                    file.add(np.append(ids, np.uint32(end_id)))
                    lengths.append(len(ids) + 1)
            yield pa.record_batch({
                "part": pa.array(np.full(len(lengths), part), pa.int32()), "file": pa.array([name] * len(lengths)),
                "row": pa.array(np.arange(row, row + len(lengths))), "doc_id": batch["doc_id"],
                "n_tokens": pa.array(lengths, pa.int64())})
            row += len(lengths)
        if file is not None:
            file.close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema["doc_id"].dataType.simpleString()
    index = store(map_batches(rows, write, f"part int, file string, row long, doc_id {kind}, n_tokens long"), "token-index")
    # Files are ordered by part; within one, a running sum places each document.
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (index.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(before_part(index, "n_tokens"), F.col("part") == F.col("before"))
            .select("part", "file", "row", "doc_id", (F.col("earlier") + F.col("inside")).alias("start"), "n_tokens"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the documents of token files (``part, file``) back: one row per document with
    ``part, row, n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as little-endian uint32."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, name in zip(batch["part"].to_pylist(), batch["file"].to_pylist(), strict=True):
                system, path = locate(folder)
                with system.open_input_file(f"{path}/{name}") as source:
                    table, row, length, check = pa.ipc.open_file(source), 0, 0, 0
                    for number in range(table.num_record_batches):
                        some = table.get_batch(number)
                        ids, real, last = (some[c].flatten().to_numpy(zero_copy_only=False) for c in ("ids", "real", "last"))
                        ids = ids[:int(real.sum())].astype("<u4")
                        low, lengths, checks = 0, [], []
                        for high in (np.flatnonzero(last) + 1).tolist():
                            checks.append(zlib.crc32(ids[low:high], check))
                            lengths.append(length + high - low)
                            low, length, check = high, 0, 0
                        length, check = length + len(ids) - low, zlib.crc32(ids[low:], check)
                        yield pa.record_batch({
                            "part": pa.array(np.full(len(lengths), part), pa.int32()),
                            "row": pa.array(np.arange(row, row + len(lengths))),
                            "n_tokens": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(checks, pa.int64())})
                        row += len(lengths)

    return map_batches(files, read, "part int, row long, n_tokens long, ids_crc32 long")


def tokenize_table(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the session's shared folder and read them back:
    ``doc_id, start, n_tokens, ids_crc32, file``. The tokenizer defaults to ``byte_bpe_50k.json``
    in the folder that the environment variable TOKENIZER_DIR names."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_dir(docs.sparkSession, "token-files")
    index = write_token_files(docs, tokenizer_file, folder)
    files = one_task_each(index.select("part", "file").distinct())
    found = read_token_files(files, folder)
    return (found.join(index.drop("n_tokens"), ["part", "row"])
            .select("doc_id", "start", "n_tokens", "ids_crc32", "file"))


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token files of the whole ``documents`` table, read back."""
    return tokenize_table(spark.read.parquet(f"{root}/documents.parquet"))
