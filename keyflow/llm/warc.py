"""Write web pages to Zstandard-compressed WARC archives, and read such archives.

An archive begins with a skippable frame that holds a compression dictionary;
then each record is one frame.  A page whose content another page has already
is written as a ``revisit`` record, which refers to that page and has no body.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.staging import file_folder, stage_table

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame with the dictionary
FRAME = 0xFD2FB528
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_DATE = "1970-01-01T00:00:00Z"  # pages carry no date of capture


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record; without a body if it refers to another."""
    body = payload if refers_to is None else b""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", NO_DATE)]
    if url is not None:  # control characters would break the header
        fields.append(("WARC-Target-URI", quote(url, safe="".join(map(chr, range(0x21, 0x7F))))))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("WARC-Payload-Digest", f"sha256:{digest}"), ("Payload-Length", len(payload)),
               ("Content-Type", "text/html"), ("Content-Length", len(body))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers (names in lower case) and ``body`` of a record; ValueError if its form, length or digest is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.\d", version):
        raise ValueError("no WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("a header line without a colon")
        fields[name.strip().lower()] = value.strip()
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"no {name}")
    size = fields["content-length"]
    if not re.fullmatch(r"[0-9]+", size) or len(rest) != int(size) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("content-length is not the length of the body")
    body, digest = rest[:-4], fields.get("warc-payload-digest", "")
    if fields["warc-type"] == "response" and digest.startswith("sha256:") \
            and digest[7:].lower() != hashlib.sha256(body).hexdigest():
        raise ValueError("the body is not what its digest says")
    return fields | {"body": body}


def write_archive(uri: str, records: list[bytes], dictionary_bytes: int = 1 << 16) -> None:
    """Write records, compressed with a dictionary of the beginnings of some of them."""
    some = records[::max(1, len(records) // 32)]
    shared = b"".join(r[:dictionary_bytes // 32] for r in some)[:dictionary_bytes]
    dictionary = zstandard.ZstdCompressionDict(shared, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_output_stream(path) as out:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared)
        for record in records:
            out.write(compressor.compress(record))


def read_archive(uri: str) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_stream(path) as source:
        held = source.read(8)
        dictionary = None
        if len(held) == 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_FRAME:
            size = struct.unpack("<I", held[4:])[0]
            shared = source.read(size)
            if len(shared) != size:
                raise ValueError("the dictionary ends too early")
            if shared[:4] == struct.pack("<I", FRAME):
                shared = zstandard.ZstdDecompressor().decompressobj().decompress(shared)
            dictionary, held = zstandard.ZstdCompressionDict(shared), b""
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        while held := held or source.read(1 << 20):
            frame, parts = decompressor.decompressobj(), []
            while True:
                parts.append(frame.decompress(held))
                if frame.eof:
                    break
                held = source.read(1 << 20)
                if not held:
                    raise ValueError("the last frame ends too early")
            held = frame.unused_data
            yield b"".join(parts)


def archive_pages(pages: DataFrame, least_shared: int = 100, bytes_per_archive: int = 1 << 25) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of each row as a record; returns ``uri`` and ``n_records`` of each archive.

    Of pages with equal content of at least ``least_shared`` bytes, that with
    the smallest ``page_id`` has the body and the others refer to it.  Null
    content is empty.  Pages without an id are never referred to and always
    have a body, as have repeated rows of the page referred to.  An archive
    is closed at about ``bytes_per_archive`` of uncompressed records, and
    only archives of task attempts that succeeded are listed.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    shared = digests.filter((F.col("size") >= least_shared) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = (shared.join(first, "digest").filter("page_id <> refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    folder = file_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, held = [], 0

        def close() -> pa.RecordBatch:
            uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            write_archive(uri, records)
            return pa.RecordBatch.from_pydict({"uri": [uri], "n_records": pa.array([len(records)], pa.int64())})

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                records.append(format_record(page_id, url, html or b"", digest, refers_to))
                held += len(records[-1])
                if held >= bytes_per_archive:
                    yield close()
                    records, held = [], 0
        if records:
            yield close()

    whole = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    marked = whole.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")
    return stage_table(marked.mapInArrow(write, "uri string, n_records long"), "archive-list")


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of the archives in column ``uri``, checked.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (hex), ``html`` (null for revisits)
    and ``error``, which says what is wrong with a record and is null if
    nothing is.  Where a frame can't be decoded, the rest of its archive is
    one row with an ``error``.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("html", pa.string()), ("error", pa.string())])

    def page_of(reference: str) -> int | None:
        number = re.fullmatch(r"<urn:page:(-?[0-9]+)>", reference)
        return int(number[1]) if number else None

    def row(record: bytes) -> dict:
        try:
            fields = parse_record(record)
        except ValueError as fault:
            return {"error": str(fault)}
        kind, body = fields["warc-type"], fields["body"]
        return {"page_id": page_of(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": kind,
                "refers_to": page_of(fields.get("warc-refers-to", "")),
                "payload_bytes": int(fields.get("payload-length", len(body))) if kind == "revisit" else len(body),
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
                "html": body.decode("utf-8", "replace") if kind == "response" else None}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            rows, held = [], 0
            try:
                for record in read_archive(uri):
                    rows.append(row(record))
                    held += len(record)
                    if held >= 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            except (ValueError, zstandard.ZstdError) as fault:
                rows.append({"error": f"{uri}: {fault}"})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("uri").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                   "payload_digest string, html string, error string")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from archives: size and digest of its content, and the page it refers to, if any."""
    archives = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return read_pages(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")
