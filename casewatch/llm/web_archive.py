"""Web archives (WARC) as a table of payload chunks.

Records are written as one gzip member each, so reading can begin at any record.
Reading streams every payload as numbered chunks that carry the size and digest
of all bytes so far. No step holds more than one chunk of a record besides the
input row itself.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import new_file, open_file, shared_folder, store
from casewatch.session import broadcast_if_small

CHUNK_BYTES = 1 << 20
# Compressed bytes after which another task may read on.
BLOCK_BYTES = 64 << 20

RECORD_URN = "urn:record:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCKS = "uri string, start long, length long, records long"
_CHUNKS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("chunk", pa.int64()), ("data", pa.binary()),
    ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("is_last", pa.bool_()),
])


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _header(row: dict, size: int, stored: int, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] is not None else "response",
        "WARC-Record-ID": f"<{RECORD_URN}{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base32_digest(bytes.fromhex(row["sha1"])),
        "X-Payload-Length": str(size),
    }
    if row["target_uri"] is not None:
        fields["WARC-Target-URI"] = quote(row["target_uri"], safe="%/:=&?~#+!$,;'@()*[]")
    if row["refers_to"] is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD_URN}{row['refers_to']}>", "WARC-Profile": _REVISIT}
    fields |= {"Content-Type": "text/html", "Content-Length": str(stored)}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode()


def write_archives(records: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row and return the blocks of the files written.

    `records` has `record_id` (integer, unique), `target_uri` and `payload`
    (binary; null is empty). Of equal payloads of at least `min_revisit_bytes`
    bytes, the one with the smallest record_id is stored as a response and the
    others as revisits that refer to it. Every task attempt writes a file of its
    own, and only the files in the returned table count.
    """
    records = records.select(
        F.col("record_id").cast("long"), F.col("target_uri").cast("string"),
        F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    digests = records.where(F.length("payload") >= min_revisit_bytes).select("record_id", "sha1")
    repeated = store(
        digests.groupBy("sha1").agg(F.min("record_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"),
        "repeated",
    )
    refers = F.when((F.col("record_id") > F.col("first_id")) & (F.length("payload") >= min_revisit_bytes), F.col("first_id"))
    rows = records.join(broadcast_if_small(repeated.drop("n")), "sha1", "left").withColumn("refers_to", refers)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with new_file(folder, ".warc.gz") as (uri, stream):
            start = count = 0
            for batch in batches:
                payloads = batch.column("payload")
                for row, payload in zip(batch.drop_columns(["payload"]).to_pylist(), payloads, strict=True):
                    data = memoryview(payload.as_buffer())
                    stored = data if row["refers_to"] is None else data[:0]
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    stream.write(packer.compress(_header(row, len(data), len(stored), date)))
                    for at in range(0, len(stored), CHUNK_BYTES):
                        stream.write(packer.compress(stored[at : at + CHUNK_BYTES]))
                    stream.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    count += 1
                    if stream.tell() - start >= BLOCK_BYTES:
                        blocks.append((uri, start, stream.tell() - start, count))
                        start, count = stream.tell(), 0
            if count:
                blocks.append((uri, start, stream.tell() - start, count))
        columns = zip(*blocks, strict=True) if blocks else ([],) * 4
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                              ["uri", "start", "length", "records"])

    return store(rows.select("record_id", "target_uri", "payload", "sha1", "refers_to").mapInArrow(write, _BLOCKS), "blocks")


class _Members:
    """Reads the gzip members of a block, a bounded piece at a time."""

    def __init__(self, file, start: int, length: int):
        file.seek(start)
        self.file, self.left, self.raw = file, length, b""

    def member(self) -> Iterator[bytes]:
        """The next member's content."""
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            if not self.raw:
                self.raw = self.file.read(min(CHUNK_BYTES, self.left))
                self.left -= len(self.raw)
                if not self.raw:
                    raise EOFError("the archive ends inside a record")
            piece = unpacker.decompress(self.raw, CHUNK_BYTES)
            self.raw = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            if piece:
                yield piece

    def __iter__(self) -> Iterator[Iterator[bytes]]:
        while self.raw or self.left > 0:
            yield self.member()


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def record_chunks(pieces: Iterator[bytes], chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The rows of one record; a record without a payload has one empty chunk."""
    held = b""
    while b"\r\n\r\n" not in held:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a record has no end of header")
        held += piece
    header, _, held = held.partition(b"\r\n\r\n")
    fields = _fields(header)
    left = int(fields["content-length"])
    row = {
        "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"), "refers_to": (fields.get("warc-refers-to") or "").strip("<>") or None,
        "payload_digest": (fields.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
        "payload_bytes": int(fields.get("x-payload-length", left)),
    }
    digest, size, number = hashlib.sha1(), 0, 0
    while True:
        while len(held) < min(chunk_bytes, left):
            held += next(pieces)
        data, held = held[: min(chunk_bytes, left)], held[min(chunk_bytes, left) :]
        digest.update(data)
        size, left = size + len(data), left - len(data)
        yield row | {
            "chunk": number, "data": data, "bytes_so_far": size, "digest_so_far": base32_digest(digest.digest()),
            "is_last": left == 0,
        }
        number += 1
        if not left:
            break
    for _ in pieces:  # the end of the member
        pass


def read_archives(blocks: DataFrame) -> DataFrame:
    """The chunk table of archives written as one gzip member per record.

    `blocks` names ranges of files (`uri`, `start`, `length`); each is read by one
    task. The last chunk of a record carries the size and digest of its whole
    payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                rows, held = [], 0
                with open_file(block["uri"]) as file:
                    for pieces in _Members(file, block["start"], block["length"]):
                        for row in record_chunks(pieces):
                            rows.append(row)
                            held += len(row["data"]) + 500
                            if held >= 4 * CHUNK_BYTES:
                                yield pa.RecordBatch.from_pylist(rows, _CHUNKS)
                                rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _CHUNKS)

    schema = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
              "payload_bytes long, chunk long, data binary, bytes_so_far long, digest_so_far string, is_last boolean")
    n = max(1, blocks.count())
    return blocks.select("uri", "start", "length").repartition(n).mapInArrow(read, schema)


def _number(urn: str) -> Column:
    return F.substring_index(urn, ":", -1).cast("long")


def archived_payloads(records: DataFrame, name: str = "archives") -> DataFrame:
    """Write records to new archives on shared storage and read them back.

    Returns a row per record: `record_id`, `payload_bytes`, `payload_digest`,
    `record_type`, `refers_to` and `intact`, which tells whether the stored bytes
    match the digest in the record's header.
    """
    blocks = write_archives(records, shared_folder(records.sparkSession, name))
    last = read_archives(blocks).where("is_last")
    stored = F.col("record_type") == "response"
    return last.select(
        _number("record_id").alias("record_id"),
        F.when(stored, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", _number("refers_to").alias("refers_to"),
        (~stored | (F.col("digest_so_far") == F.col("payload_digest"))).alias("intact"),
    )
