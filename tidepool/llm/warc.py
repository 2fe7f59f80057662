"""WARC archives compressed record by record with a Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary; each
record follows as a frame of its own, so a reader can start at any record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import written

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
CHUNK = 128 << 10
SMALLEST_REVISIT = 1000


class ArchiveError(ValueError):
    """An archive or record that does not keep to the format."""


def encode_record(page: str, url: str, payload: bytes, payload_bytes: int, sha1: str,
                  refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    block = http % payload_bytes + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date,
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile":
                   "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, found, rest = data.partition(b"\r\n\r\n")
    start, *lines = head.split(b"\r\n")
    if not found or not start.startswith(first):
        raise ArchiveError(f"expected a {first.decode()} header, found {data[:40]!r}")
    pairs = [line.decode("utf-8", "replace").partition(":") for line in lines]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def _record_name(value: str) -> str:
    return value.removeprefix("<").removesuffix(">").removeprefix("urn:page:")


def _check_digest(stated: str | None, data: bytes, name: str) -> None:
    """Raise if ``data`` does not have the digest stated for it, as in
    ``sha1:...`` with base 32 or hexadecimal digits.  Unknown algorithms pass."""
    algorithm, _, value = (stated or "").partition(":")
    if algorithm.lower().replace("-", "") not in ("md5", "sha1", "sha256", "sha512"):
        return
    digest = hashlib.new(algorithm.lower().replace("-", ""), data).digest()
    if value.lower() != digest.hex() and value.upper().rstrip("=") != base64.b32encode(digest).decode().rstrip("="):
        raise ArchiveError(f"record {name} differs from its digest")


def _stated_sha1(stated: str) -> str | None:
    """The hexadecimal SHA-1 that a header states; None for other digests."""
    algorithm, _, value = stated.partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()
    except ValueError as e:
        raise ArchiveError(f"bad digest: {stated}") from e


def _unchunked(body: bytes) -> bytes:
    """An HTTP body without the lengths of its chunks; as it is if it has none."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    return body


def decode_record(data: bytes) -> tuple[str | None, str, str | None, int | None, str | None, bytes | None]:
    """Page, record type, page referred to, payload bytes, SHA-1 and payload.

    The payload of a request or response over HTTP is its body, and that of any
    other record, such as ``warcinfo`` or ``metadata``, its whole block.  A
    revisit has no payload; its length and SHA-1 are those stated, null if
    they are not.  Raises ``ArchiveError`` if a header that every record needs
    is missing, or a stated length or digest is wrong.
    """
    head, block = _headers(data, b"WARC/")
    try:
        kind, length, page = head["warc-type"], int(head["content-length"]), _record_name(head["warc-record-id"])
    except (KeyError, ValueError) as e:
        raise ArchiveError(f"bad or missing header: {e}") from e
    if block[length:] != b"\r\n\r\n" or length > len(block):
        raise ArchiveError(f"record {page} does not have its {length} bytes")
    payload, http = block[:length], {}
    _check_digest(head.get("warc-block-digest"), payload, page)
    if head.get("content-type", "").startswith("application/http") and payload:
        http, payload = _headers(payload, b"HTTP/" if kind in ("response", "revisit") else b"")
    stated = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
    if kind == "revisit":
        return (page or None, kind, _record_name(head.get("warc-refers-to", "")) or None, stated,
                _stated_sha1(head.get("warc-payload-digest", "")), None)
    chunked = "chunked" in http.get("transfer-encoding", "").lower()
    if stated not in (None, len(payload)) and not chunked and "warc-truncated" not in head:
        raise ArchiveError(f"payload of record {page} differs from its length")
    whole = _unchunked(payload) if chunked else payload
    try:
        _check_digest(head.get("warc-payload-digest"), whole, page)
    except ArchiveError:  # some writers take the digest of the chunks as sent
        if not chunked:
            raise
        _check_digest(head.get("warc-payload-digest"), payload, page)
    return page or None, kind, None, len(whole), hashlib.sha1(whole).hexdigest(), whole


def write_archive(out, records: Iterator[bytes]) -> int:
    """Write one archive; the dictionary is trained on its first records.
    Returns the number of records."""
    sample, held = [], 0
    for record in records:
        sample.append(record)
        held += len(record)
        if held >= SAMPLE_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too uniform records
        trained = b"".join(sample)[:DICTIONARY_BYTES]
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained))
    n = 0
    for source in (sample, records):
        for record in source:
            out.write(compressor.compress(record))
            n += 1
    return n


def read_archive(source) -> Iterator[bytes]:
    """The archive's records, one at a time.  An archive may do without a dictionary."""
    start = source.read(8)
    magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
    if start[:4] == zstandard.FRAME_HEADER:
        decompressor, rest = zstandard.ZstdDecompressor(), start
    elif magic == DICTIONARY_FRAME:
        held = source.read(size)
        if len(held) != size:
            raise ArchiveError("the dictionary frame is cut off")
        if held[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
            held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
        rest = source.read(CHUNK)
    else:
        raise ArchiveError("the archive starts with neither a dictionary nor a record")
    while rest:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := source.read(CHUNK)):
                raise ArchiveError("the last record is cut off")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)
        rest = rest or source.read(CHUNK)


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder if "://" in folder else
                                          "file://" + folder.removeprefix("file:"))


def _record_types(pages: DataFrame) -> DataFrame:
    """For each payload digest that several large pages share, the largest page."""
    return (pages.where(F.col("payload_bytes") >= SMALLEST_REVISIT).groupBy("payload_digest")
            .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
            .where("copies > 1").select("payload_digest", "original"))


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", archive_bytes: int = 256 << 20,
               date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` and return ``archive, records``.

    A null html is an empty payload.  Of pages with equal payloads of at least
    ``SMALLEST_REVISIT`` bytes the one with the largest id is stored and the
    others refer to it.  A null id is written as an empty one and read back as
    null.  A task starts another archive after ``archive_bytes`` of records.
    Several rows with that largest id are each stored.  Archives have names of their own for every attempt of a task,
    and only those listed in the returned table count.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    full = pages.select(F.col(id_col).alias("page_id"), F.coalesce(url_col, F.lit("")).alias("url"),
                        html.alias("payload"), F.sha1(html).alias("payload_digest"),
                        F.octet_length(html).cast("bigint").alias("payload_bytes"))
    typed = full.join(_record_types(full.drop("payload", "url")), "payload_digest", "left").select(
        F.col("page_id").cast("string"), "url",
        F.when((F.col("payload_bytes") >= SMALLEST_REVISIT)
               & ~F.col("original").eqNullSafe(F.col("page_id")),
               F.col("original").cast("string")).alias("refers_to"),
        "payload_bytes", "payload_digest", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(column[i].as_py() for column in batch.columns)
                for batch in batches for i in range(batch.num_rows))
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)

        def records(first: tuple) -> Iterator[bytes]:
            row, size = first, 0
            while row is not None:
                page, url, refers_to, length, digest, payload = row
                record = encode_record(page or "", url, payload, length, digest, refers_to, date)
                size += len(record)
                yield record
                row = next(rows, None) if size < archive_bytes else None

        while (row := next(rows, None)) is not None:
            name = f"{path}/{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(name, compression=None) as out:
                n = write_archive(out, records(row))
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([n], pa.int64())})

    return written(typed.mapInArrow(write, "archive string, records bigint"), folder, "archives")


def read_warc(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the listed archives: ``page_id`` as text, ``record_type,
    refers_to, payload_bytes, payload_digest`` and, but for revisits, the ``payload``.
    Records of every type come back, ``warcinfo`` and ``request`` among them; for
    those of other writers ``page_id`` is the record's own id.
    An archive that breaks the format fails the job with an ``ArchiveError``."""
    fields = {"page_id": pa.string(), "record_type": pa.string(), "refers_to": pa.string(),
              "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}
    wanted = list(fields)[:None if with_payload else -1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_stream(name, compression=None) as source:
                    rows, size = [], 0
                    for record in read_archive(source):
                        rows.append(decode_record(record)[:len(wanted)])
                        size += len(record) if with_payload else 200
                        if size >= 16 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                    yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in wanted]
        return pa.RecordBatch.from_arrays([pa.array(c, fields[n]) for n, c in zip(wanted, columns)],
                                          names=wanted)

    ddl = "page_id string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"
    return archives.select("archive").mapInArrow(read, ddl + ", payload binary" * with_payload)
