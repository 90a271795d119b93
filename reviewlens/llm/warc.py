"""WARC archives of fetched pages and one capture history over all of them.

Tasks write gzip WARC files, one member per record. A payload that occurs more than once is
stored once: one capture is a ``response``, the others are ``revisit`` records that refer to it.
Each task's index entries form a run sorted by URL key and time. The runs are dealt out by key
range and every range merges its pieces of all runs with a loser tree, so the merged parts, one
after the other, are the capture history of the whole crawl.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.files import before_part, create, locate, one_task_each
from reviewlens.session import map_batches, store, work_dir

#: Captures whose time is unknown carry this date.
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
#: Captures that one range of the merged history holds at most, unless fewer shuffle partitions would remain.
CAPTURES_PER_RANGE = 500_000
READ_BYTES = 1 << 20
_INDEX = "url_key string, captured_at timestamp, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then the path and query, without the fragment.

    ``https://www.a.org/x?y=1#z`` becomes ``org,a)/x?y=1``. Text that is no URL is its own key.
    """
    text = (url or "").strip().lower()
    try:
        parts = urlsplit(text)
        host = parts.hostname
    except ValueError:
        return text
    if not host:
        return text
    labels = host.removeprefix("www.").split(".")
    return f"{','.join(reversed(labels))}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record(page_id: int | None, url: str | None, time: datetime, payload: bytes, response_id: int | None) -> bytes:
    """One WARC record; a revisit of ``response_id`` if that is given. A revisit keeps the HTTP
    headers, so the length of the payload it stands for is known."""
    revisit = response_id is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:capture:{'' if page_id is None else page_id}>",
        "WARC-Date": time.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:capture:{response_id}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class LoserTree:
    """Merges k sorted runs: each inner node remembers the run that lost there, so the next
    smallest item costs one walk from a leaf to the root."""

    def __init__(self, runs: Iterable[Iterable], key: Callable) -> None:
        self.runs, self.key = [iter(run) for run in runs], key
        self.heads = [next(run, None) for run in self.runs]
        count = len(self.runs)
        self.losers = [-1] * max(count, 1)
        for leaf in range(count):
            self._replay(leaf)

    def _before(self, one: int, other: int) -> bool:
        a, b = self.heads[one], self.heads[other]
        if a is None or b is None:
            return b is None and a is not None
        return (self.key(a), one) < (self.key(b), other)

    def _replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            if self.losers[node] == -1:  # while the tree is built: wait here for an opponent
                self.losers[node] = winner
                return
            if self._before(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[winner := self.losers[0]] is not None:
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self._replay(winner)


def sorted_runs(rows: Iterable[dict], key: Callable) -> list[list[dict]]:
    """Cut rows into maximal runs in ascending order of ``key``."""
    runs: list[list[dict]] = []
    for row in rows:
        if runs and key(runs[-1][-1]) <= key(row):
            runs[-1].append(row)
        else:
            runs.append([row])
    return runs


def history_key(row: dict) -> tuple:
    """Order of captures in the history, as Spark sorts the same columns (null ids first)."""
    page = row["page_id"]
    return row["url_key"].encode(), row["captured_at"], page is not None, page or 0


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html[, captured_at]`` as WARC files and return the index of runs.

    Null html is an empty payload. Of captures with equal payloads those with the largest page_id
    are responses and the smaller ones revisits; null ids count as smaller than any other, but
    are responses where the payload has no id at all.
    """
    time = F.col("captured_at") if "captured_at" in pages.columns else F.lit(None)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), time.cast("timestamp").alias("captured_at"))
    digest = F.sha1(F.encode("html", "UTF-8"))
    # Only payloads that occur again matter to the join. Its stored size lets Spark choose a
    # broadcast, which leaves the pages where they are, only while that table is small.
    repeated = store(pages.groupBy(digest.alias("sha1")).agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "repeated-payloads")
    pages = (pages.join(repeated, digest == F.col("sha1"), "left").drop("sha1")
             .withColumn("response_id", F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, sink, offset, entries = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz", None, 0, []
        for batch in batches:
            sink = sink or create(folder, name)
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    at = row["captured_at"] or UNKNOWN_TIME
                    member = gzip.compress(record(row["page_id"], row["url"], at, row["html"].encode(), row["response_id"]), 4, mtime=0)
                    sink.write(member)
                    entries.append({"url_key": url_key(row["url"]), "captured_at": at, "page_id": row["page_id"],
                                    "file": name, "offset": offset, "length": len(member)})
                    offset += len(member)
        if sink:
            sink.close()
            entries.sort(key=history_key)
            for start in range(0, len(entries), 10_000):
                yield pa.RecordBatch.from_pylist(entries[start:start + 10_000], schema=schema)

    schema = pa.schema({"url_key": pa.string(), "captured_at": pa.timestamp("us", "UTC"), "page_id": pa.int64(),
                        "file": pa.string(), "offset": pa.int64(), "length": pa.int64()})
    return store(map_batches(pages, write, _INDEX), "capture-runs")


def merge_history(runs: DataFrame) -> DataFrame:
    """Merge index runs into the capture history: the index with its global ``position``.

    Ranges are cut by URL key, time and page_id together, so one URL with very many captures is
    spread over several of them. A range is the most that one task holds.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, schema, merged = TaskContext.get().partitionId(), 0, None, []
        entries = []
        for batch in batches:
            schema = batch.schema
            entries += batch.to_pylist()
        for entry in LoserTree(sorted_runs(entries, history_key), history_key):
            merged.append(entry | {"part": part, "row": row})
            row += 1
            if len(merged) == 10_000:
                yield pa.RecordBatch.from_pylist(merged, schema=schema.append(pa.field("part", pa.int32())).append(pa.field("row", pa.int64())))
                merged = []
        if merged:
            yield pa.RecordBatch.from_pylist(merged, schema=schema.append(pa.field("part", pa.int32())).append(pa.field("row", pa.int64())))

    ranges = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // CAPTURES_PER_RANGE))
    dealt = runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
    merged = store(map_batches(dealt, merge, _INDEX + ", part int, row long"), "capture-history")
    before = before_part(merged.withColumn("one", F.lit(1)), "one")
    return merged.join(before, F.col("part") == F.col("before")).select(
        "url_key", "captured_at", "page_id", "file", F.col("offset").alias("at"), "length",
        (F.col("earlier") + F.col("row")).alias("position"))


def parse_record(data: bytes) -> dict:
    """Fields of one record; the payload's length and digest are checked against its content."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(text) if (text := fields.get(name, "")[len("<urn:capture:"):-1]) else None
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": length, "payload_digest": digest,
            "record_type": kind, "refers_to": number("WARC-Refers-To")}


def read_members(source) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member of a file, read as a stream."""
    offset, waiting = 0, b""
    while True:
        unpack, parts, used = zlib.decompressobj(wbits=31), [], 0
        while not unpack.eof:
            waiting = waiting or source.read(READ_BYTES)
            if not waiting:
                if used:
                    raise ValueError("the archive ends within a record")
                return
            parts.append(unpack.decompress(waiting))
            used += len(waiting) - len(unpack.unused_data)
            waiting = unpack.unused_data
        yield offset, b"".join(parts)
        offset += used


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives named in ``files(file)``, with its file and offset ``at``."""
    schema = pa.schema({"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                        "record_type": pa.string(), "refers_to": pa.int64(), "file": pa.string(), "at": pa.int64()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                system, path = locate(folder)
                with system.open_input_stream(f"{path}/{name}", compression=None) as source:
                    rows = []
                    for offset, data in read_members(source):
                        rows.append(parse_record(data) | {"file": name, "at": offset})
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return map_batches(files, read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                    "refers_to long, file string, at long")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table, read it back and place each capture in the history."""
    folder = work_dir(spark, "archives")
    runs = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    found = read_archives(one_task_each(runs.select("file").distinct()), folder)
    history = merge_history(runs).select("file", "at", "url_key", "position")
    return (found.join(history, ["file", "at"])
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "position"))
