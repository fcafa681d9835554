"""Writes web pages as dictionary-compressed WARC archives, and reads them back.

Each archive starts with a skippable Zstandard frame holding a dictionary built from records of that
archive; every record then is a frame of its own, compressed with the dictionary. Pages with equal
payloads are stored once: the one with the smallest id is the response, the others revisit it.

Spark's text writer stores the frames, so archives go to any file system that Spark writes to, and
an executor lost in the middle leaves no partial archive. The writer's line separator is an empty
skippable frame, which readers of the format pass over.

A null html is an empty payload, a null url an empty one. Repeated rows of a response are responses
too. Pages without an id are never referred to. Other columns are not archived. An empty table gives
an archive folder without records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.llm.storage import stored

DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def link_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload and refers_to: the smallest page_id with the same payload, if another.

    Payloads under `least_bytes` never refer to others.
    """
    pages = pages.select(
        "page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    long_enough = F.octet_length("payload") >= least_bytes
    first = pages.where(long_enough).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").select("digest", "first"), "first-pages")
    linked = pages.join(first, "digest", "left")
    return linked.select("page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def _name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record with HTTP headers; a revisit has no body, but its headers tell the full length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page),
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = _name(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = http if refers_to is not None else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the records themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:size], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, path: str, date: str, dictionary_bytes: int = 64 << 10, sample_bytes: int = 4 << 20) -> None:
    """Writes the pages of each partition as one archive under `path`.

    The dictionary is built from the first `sample_bytes` of the archive's records. `date` is the
    capture time in the form 2026-03-01T00:00:00Z.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, compressor = [], 0, None

        def flush():
            nonlocal compressor
            out = []
            if compressor is None:
                dictionary = build_dictionary(held, dictionary_bytes)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
                content = dictionary.as_bytes()
                out.append(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
            out += [compressor.compress(r) for r in held]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(record(*row, date))
                size += len(held[-1])
                if size >= sample_bytes:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    rows = pages.select("page_id", "url", "payload", "refers_to").mapInArrow(frames, "frame binary")
    rows.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, in the columns of RECORDS."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    stream = io.BufferedReader(
        zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(memoryview(archive)[8 + size :], read_across_frames=True), 1 << 20
    )
    while line := stream.readline():
        head = line
        while (line := stream.readline()) != b"\r\n":
            head += line
        fields = _fields(head)
        http, _, payload = stream.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        length = int(_fields(http)["Content-Length"])
        if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (length, digest):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
        yield (
            _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI", ""), length, digest, kind,
            _page(fields.get("WARC-Refers-To")), payload if kind == "response" else None,
        )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under `path`; `payloads=False` leaves the payload column null."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for row in records(archive.as_py()) if len(archive.as_py()) else ():
                    rows.append(row if payloads else (*row[:-1], None))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)
