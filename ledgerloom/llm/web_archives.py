"""WARC archives compressed with Zstandard: one frame per record and a shared dictionary.

A file starts with a skippable frame that holds the dictionary; every record
after it is a frame of its own, so single records can be read at their offset.
Payloads that were already archived become ``revisit`` records without a body.

Defined cases: a null page is an empty payload. Of pages with equal payloads of
at least ``MIN_REVISIT_BYTES`` the smallest ``page_id`` is the response, and rows
that repeat that id are responses too; pages without an id refer to it like any
others. A damaged archive raises ``ValueError``.
"""

from __future__ import annotations

import datetime
import hashlib

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import create_file, open_file, saved

MIN_REVISIT_BYTES = 100
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
FILE_BYTES = 32 << 20
SAMPLES, SAMPLE_CHARS, DICTIONARY_BYTES = 500, 16_384, 65_536
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, target_uri string, payload binary, payload_bytes bigint, payload_digest string, refers_to string"


def compression_dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on the starts of at most ``SAMPLES`` pages; empty if they are too few.

    It only affects the archives' size.
    """
    samples = [r[0].encode() for r in pages.select(F.substring("html", 1, SAMPLE_CHARS)).filter("html is not null")
               .limit(SAMPLES).toDF("html").collect() if r[0]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``payload_bytes``, ``digest`` and ``refers_to`` (null for responses)."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html",
                        F.octet_length(payload).cast("bigint").alias("payload_bytes"),
                        F.sha2(payload, 256).alias("digest"))
    first = (rows.filter(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    return (rows.join(first, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first"))


def _record(page_id, url, html, size, digest, refers_to, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + (html or "").encode()
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{page_urn(page_id)}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.insert(1, "WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{page_urn(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return b"".join((b"WARC/1.1\r\n", "\r\n".join(head).encode(), b"\r\n\r\n", block, b"\r\n\r\n"))


def page_urn(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); return the saved list of files."""
    dictionary = compression_dictionary(pages)
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        out, uri, size, records = None, None, 0, 0

        def done():
            out.close()
            return pa.RecordBatch.from_pydict({"file": [uri], "records": [records], "bytes": [size]})

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "payload_bytes", "digest", "refers_to"))):
                if out is None:
                    uri, out = create_file(folder, ".warc.zst")
                    size = records = 0
                    if dictionary:
                        size = out.write(DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary)
                size += out.write(compressor.compress(_record(*row, date)))
                records += 1
                if size >= FILE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    return saved(with_revisits(pages).mapInArrow(run, "file string, records bigint, bytes bigint"), "archive-files")


def frame_end(data: memoryview, start: int) -> int:
    """Where the Zstandard frame at ``start`` ends, read off its block headers."""
    if data[start: start + 4] != FRAME_MAGIC:
        raise ValueError(f"no frame at byte {start}")
    head = bytes(data[start: start + 18])
    at, last = start + zstandard.frame_header_size(head), False
    while not last:
        block = int.from_bytes(data[at: at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
        if at > len(data) or kind == 3:
            raise ValueError(f"the frame at byte {start} is cut short or damaged")
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def _headers(data: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = data.decode().split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in pairs):
        raise ValueError("a header line has no colon")
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> tuple:
    """One record with its lengths and payload digest checked, as a row of ``RECORD``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    if not version.startswith("WARC/1."):
        raise ValueError("the record has no version line")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"the record lacks {sorted(missing)}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block is not {size} bytes long")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length, digest = int(_headers(http)[1]["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload differs from its length or digest")
    return (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"),
            None if revisit else payload, length, digest,
            fields["warc-refers-to"].strip("<>") if revisit else None)


def read_archive(data: bytes):
    """All records of one archive file."""
    view, at, shared = memoryview(data), 0, None
    if view[:4] == DICTIONARY_MAGIC:
        at = 8 + int.from_bytes(view[4:8], "little")
        dictionary = bytes(view[8:at])
        if dictionary[:4] == FRAME_MAGIC:
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        shared = zstandard.ZstdCompressionDict(dictionary)
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    while at < len(view):
        end = frame_end(view, at)
        yield parse_record(decompressor.decompressobj().decompress(view[at:end]))
        at = end


def read_archives(files: DataFrame) -> DataFrame:
    """The records of all archives in ``files`` (``file``, ``records``)."""
    names = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.int64() if " bigint" in c else pa.binary() if " binary" in c else pa.string() for c in RECORD.split(", ")]

    def run(batches):
        for batch in batches:
            for uri, records in zip(batch.column("file").to_pylist(), batch.column("records").to_pylist()):
                with open_file(uri) as file:
                    data = file.read()
                rows, size = [], 0
                for row in read_archive(data):
                    rows.append(row)
                    records -= 1
                    size += row[4]
                    if size > 4 << 20 or not records:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if records or rows:
                    raise ValueError(f"{uri} does not hold the listed number of records")

    return files.repartition("file").mapInArrow(run, RECORD)
