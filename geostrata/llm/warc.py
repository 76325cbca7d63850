"""Web archives in ``.warc.zst`` form, written and read in parallel.

Each archive starts with a skippable frame that holds a Zstandard dictionary built from
the archive's own first records; every record is a frame of its own, compressed with that
dictionary, so records stay small and can still be read singly. A payload that occurs
more than once is stored once: further records refer to the first.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostrata.llm.columns import written
from geostrata.llm.shared_files import create, stream

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that archive readers look for
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 2 << 20
LEAST_SHARED = 100
_READ = 64 << 10


def _mark_revisits(pages: DataFrame, least: int) -> DataFrame:
    """Pages (id, url, payload) with ``digest``, and ``first``: the smallest id with an equal payload of ``least`` bytes.

    Payloads move once, dealt out by digest. The few digests that hold over a thousandth
    of all pages (so at most a thousand) are broadcast, and their pages dealt out by id.
    """
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    shared = written(
        pages.where(F.octet_length("payload") >= least).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "warc-shared")
    frequent = F.col("n") * 1000 > pages.count()
    hot = shared.where(frequent).select("digest", F.col("first").alias("hot"))
    rest = shared.where(~frequent).select(F.col("digest").alias("key"), "first")
    key = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.concat(F.lit("page "), F.coalesce("id", F.lit(0))))
    return (pages.join(F.broadcast(hot), "digest", "left").withColumn("key", key)
            .join(rest, "key", "left").withColumn("first", F.coalesce("hot", "first")).drop("key", "hot"))


def _record(row: dict, date: str) -> bytes:
    revisit = row["first"] is not None and row["first"] != row["id"]
    payload = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if row['id'] is None else row['id']}>", f"WARC-Date: {date}"]
    if row["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(row['url'], safe=':/?#[]@!$&()*+,;=%-._~')}")
    head.append(f"WARC-Payload-Digest: sha256:{row['digest']}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{row['first']}>"]
    block = http if revisit else http + payload
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """Trained where the records suffice, else simply their first bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "1970-01-01T00:00:00Z", least_shared: int = LEAST_SHARED) -> DataFrame:
    """Writes one archive per partition below ``folder``; returns their ``path`` and number of ``records``.

    Read only the archives that the result names: a task that was run twice leaves a file
    that it does not name. The payload is the text in UTF-8, null as empty. Of equal
    payloads of ``least_shared`` bytes or more, the smallest id is stored whole. Rows with
    a repeated id each get a record. A null id or url is left out of its record.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary").alias("payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(row, date) for batch in batches for i in range(0, batch.num_rows, 64)
                   for row in batch.slice(i, 64).to_pylist())
        first, size = [], 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= TRAINING_BYTES:
                break
        if not first:
            return
        dictionary = _dictionary(first)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        path, n = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
        with create(path) as f:
            f.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for part in (first, records):
                for record in part:
                    f.write(packer.compress(record))
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([n], pa.int64())})

    return written(_mark_revisits(rows, least_shared).mapInArrow(run, "path string, records long"), "warc-list")


def _frames(path: str) -> Iterator[bytes]:
    with stream(path) as f:
        magic, size = struct.unpack("<II", f.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary")
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(f.read(size)))
        rest = f.read(_READ)
        while rest:
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                if not rest and not (rest := f.read(_READ)):
                    raise EOFError(f"{path} ends within a record")
                parts.append(frame.decompress(rest))
                rest = frame.unused_data
            yield b"".join(parts)
            rest = rest or f.read(_READ)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = block[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(v) if (v := warc.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {"page_id": number("WARC-Record-ID"), "url": warc.get("WARC-Target-URI"), "record_type": warc["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(_fields(http)["Content-Length"]),
            "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": payload if warc["WARC-Type"] == "response" else None}


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives that column ``path`` names.

    ``payload`` is null for revisits; their size and digest are those of the payload they
    refer to. An archive that ends within a record or fails its checksum raises an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for record in _frames(path):
                    rows.append(_parsed(record))
                    size += len(record)
                    if size > TRAINING_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks).mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
             "payload binary")
