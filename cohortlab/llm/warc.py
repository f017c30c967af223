"""Writes web pages to WARC archives with a Zstandard dictionary of their own, and reads them back."""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import slices
from cohortlab.session import materialize, ship_kernels

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that carries the dictionary
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 1 << 22
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BROADCAST_ROWS = 200_000


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with its headers only."""
    name = f"urn:x-page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or name)
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
    ]
    if refers_to is not None:
        fields += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
        payload = b""
    fields.append(f"Content-Length: {len(head) + len(payload)}")
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + head + payload + b"\r\n\r\n"


def train(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of what the records share; too few to train on serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class ArchiveWriter:
    """One archive: the dictionary in a leading skippable frame, then a frame for each record."""

    def __init__(self, folder: str):
        from pyarrow import fs

        self.files, path = fs.FileSystem.from_uri(folder)
        self.files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.name, self.out = f"{folder}/{name}", self.files.open_output_stream(f"{path}/{name}")
        self.waiting, self.size, self.records, self.compressor = [], 0, 0, None

    def add(self, data: bytes) -> None:
        self.records += 1
        self.size += len(data)
        if self.compressor:
            self.out.write(self.compressor.compress(data))
        else:
            self.waiting.append(data)
            if self.size >= SAMPLE_BYTES:
                self._start()

    def _start(self) -> None:
        dictionary = train(self.waiting)
        packed = dictionary.as_bytes()
        self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        for data in self.waiting:
            self.out.write(self.compressor.compress(data))
        self.waiting = []

    def close(self) -> dict:
        if not self.compressor:
            self._start()
        self.out.close()
        return {"archive": self.name, "records": self.records, "record_bytes": self.size}


def read_records(archive: str) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """``(WARC fields, HTTP head, payload)`` of each record of an archive, one at a time."""
    from pyarrow import fs

    files, path = fs.FileSystem.from_uri(archive)
    with files.open_input_stream(path) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{archive} has no leading dictionary")
        packed = source.read(size)
        kind = zstandard.DICT_TYPE_FULLDICT if packed[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(packed, dict_type=kind)).stream_reader(source, read_across_frames=True)
        rest = b""
        while True:
            while (end := rest.find(b"\r\n\r\n")) < 0 and (more := reader.read(1 << 16)):
                rest += more
            if end < 0:
                if rest:
                    raise ValueError(f"{archive} ends inside a record")
                return
            fields = dict(line.split(": ", 1) for line in rest[:end].decode().split("\r\n")[1:])
            whole, chunks = int(fields["Content-Length"]) + 4, [rest[end + 4 :]]
            have = len(chunks[0])
            while have < whole and (more := reader.read(max(1 << 16, whole - have))):
                chunks.append(more)
                have += len(more)
            rest = b"".join(chunks)
            head, _, payload = rest[: whole - 4].partition(b"\r\n\r\n")
            yield fields, head, payload
            rest = rest[whole:]


def revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``(page_id, html_hash, refers_to)`` of pages whose payload of ``least_bytes`` or more a page of smaller id has too.

    The hash tells pages that share an id apart.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = pages.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull())
    known = known.select("page_id", F.xxhash64("html").alias("html_hash"), F.sha2(payload, 256).alias("digest"))
    firsts = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return known.join(firsts, "digest").where("page_id > refers_to").select("page_id", "html_hash", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 256 << 20) -> DataFrame:
    """Write a record for each row of ``pages(page_id, url, html)`` and return ``archive``, ``records`` and ``record_bytes``.

    ``folder`` is a path or URI that all executors can write to. Each task writes archives of its own, of about
    ``archive_bytes`` before compression. The returned list is checkpointed and names only the archives of
    tasks that ended well; a task that is run again writes new files. A null ``html`` is an empty payload. A row
    without a ``page_id`` is a response of its own and reads back without one.
    """
    ship_kernels()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    again = materialize(revisits(pages))
    if again.count() <= BROADCAST_ROWS:
        again = F.broadcast(again)
    rows = pages.select("page_id", F.xxhash64("html").alias("html_hash"), "url", "html").join(again, ["page_id", "html_hash"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in slices(batches, column="html"):
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))
            for page_id, url, page, refers_to in zip(*columns, strict=True):
                writer = writer or ArchiveWriter(folder)
                writer.add(record(page_id, url, (page or "").encode(), refers_to, date))
                if writer.size >= archive_bytes:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return materialize(rows.mapInArrow(write, "archive string, records long, record_bytes long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the listed ``archive`` files back.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (both of the full payload), ``record_type``,
    ``refers_to`` and ``payload`` (null for revisits). A payload that doesn't fit its digest is an error.
    """
    ship_kernels()
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = re.compile(r"<urn:x-page:(-?\d+)>")
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                rows, size = [], 0
                for fields, head, payload in read_records(archive):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    kind = fields["WARC-Type"]
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{fields['WARC-Record-ID']} in {archive} is damaged")
                    length = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
                    refers_to = fields.get("WARC-Refers-To")
                    own = number.fullmatch(fields["WARC-Record-ID"])
                    rows.append(
                        {
                            "page_id": int(own[1]) if own else None,
                            "url": fields["WARC-Target-URI"],
                            "payload_bytes": length,
                            "payload_digest": digest,
                            "record_type": kind,
                            "refers_to": int(number.fullmatch(refers_to)[1]) if refers_to else None,
                            "payload": payload if kind == "response" else None,
                        }
                    )
                    size += len(payload)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return archives.select("archive").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )
