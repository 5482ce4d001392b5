"""Store web pages as WARC archives and read them back record by record.

Each record is a gzip member of its own.  Pages with a payload that an earlier page has too are stored as
revisits, which name the page that holds it.  The reader goes through a file from front to end: it
inflates a little at a time, takes blocks by their stated length and checks every payload's digest.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import read_table
from .storage import new_folder, open_folder, stored

#: Shorter payloads are always stored in full.
LEAST_REVISIT_BYTES = 100
CHUNK = 1 << 16
#: Payload bytes that a reading task hands on at once.
BATCH_BYTES = 1 << 23
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"


@dataclass
class Record:
    page_id: int | None
    url: str | None
    record_type: str
    payload: bytes
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def _page_uri(page_id: int | None) -> str:
    return f"<{_ID}{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_ID)
    return int(number) if number else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One page as a compressed record; with ``refers_to`` a revisit without the payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _page_uri(page_id),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _page_uri(refers_to)}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Members:
    """Inflated bytes of one gzip member after another."""

    def __init__(self, file: BinaryIO):
        self._file, self._packed, self._text = file, b"", bytearray()
        self._inflate = zlib.decompressobj(wbits=31)

    def next_member(self) -> bool:
        """Go to the next member; false at the end of the file."""
        if self._text:
            raise ValueError("a record is followed by more bytes in its member")
        self._inflate = zlib.decompressobj(wbits=31)
        self._packed = self._packed or self._file.read(CHUNK)
        return bool(self._packed)

    def _more(self) -> bool:
        if self._inflate.eof:
            return False
        self._packed = self._packed or self._file.read(CHUNK)
        if not self._packed:
            raise ValueError("the file ends within a record")
        self._text += self._inflate.decompress(self._packed, CHUNK)
        self._packed = self._inflate.unused_data if self._inflate.eof else self._inflate.unconsumed_tail
        return True

    def take(self, n: int) -> bytes:
        while len(self._text) < n and self._more():
            pass
        if len(self._text) < n:
            raise ValueError("a block is shorter than its stated length")
        out = bytes(self._text[:n])
        del self._text[:n]
        return out

    def head(self) -> dict[str, str]:
        """Header lines up to the empty one, by lower-case name."""
        while (end := self._text.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise ValueError("a header has no end")
        lines = self.take(end + 4).decode().split("\r\n")
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:]) if k}

    def finish(self) -> None:
        """Read the rest of the member, which must be the record's two line ends."""
        if self.take(4) != b"\r\n\r\n":
            raise ValueError("a record does not end where its length says")
        while self._more():
            pass


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order; raises ``ValueError`` for a damaged one."""
    members = _Members(file)
    while members.next_member():
        fields = members.head()
        block = members.take(int(fields["content-length"]))
        members.finish()
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        if fields["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} does not have its digest")
        size = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        yield Record(_page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], payload,
                     size, digest, _page_id(fields.get("warc-refers-to")))


def _with_first_page(pages: DataFrame) -> DataFrame:
    """Adds payload digest, and for repeated payloads the smallest ``page_id`` that has it."""
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"),
                           F.octet_length(payload).alias("size"))
    narrow = digests.select("page_id", "digest", "size").filter(F.col("size") >= LEAST_REVISIT_BYTES)
    groups = narrow.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = (narrow.join(groups, "digest").filter(F.col("page_id") > F.col("first"))
             .select("page_id", "digest", "first").distinct())
    return digests.drop("size").join(later, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the ``path`` of each file.

    NULL html is an empty payload.  Of rows with equal payloads of at least ``LEAST_REVISIT_BYTES`` the one
    with the smallest ``page_id`` holds it; rows without a ``page_id``, and repeats of a holding row, hold
    theirs too.  Each task writes a file of its own; files of lost attempts are not in the result.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        system, top = open_folder(folder)
        system.create_dir(top, recursive=True)
        path, out = f"{top}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for page, url, html, digest, first in zip(*(batch.column(c).to_pylist() for c in (
                    "page_id", "url", "html", "digest", "first")), strict=True):
                out = out or system.open_output_stream(path, compression=None)
                out.write(record_bytes(page, url, (html or "").encode(), digest, first, date))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(_with_first_page(pages).mapInArrow(write, "path string"), "archive-list")


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``files``; with ``payloads`` also the html (NULL for revisits)."""
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("html", pa.string())])

    def read(batches):
        system, _ = open_folder(folder)
        rows, held = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with system.open_input_stream(path, compression=None) as file:
                    for r in read_records(file):
                        html = r.payload.decode() if payloads and r.record_type == "response" else None
                        rows.append({"page_id": r.page_id, "url": r.url, "payload_bytes": r.payload_bytes,
                                     "payload_digest": r.payload_digest, "record_type": r.record_type,
                                     "refers_to": r.refers_to, "html": html})
                        held += 200 + len(html or "")
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, types)

    n = max(files.count(), 1)
    return files.repartitionByRange(n, "path").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string,"
              " refers_to long, html string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return what the archives say of each."""
    archive = new_folder(spark, "archive")
    files = write_archives(read_table(spark, folder, "pages"), archive)
    return read_archives(files, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
