"""WARC archives of web pages: written so that equal payloads are stored once, and read back record by record.

Each record is a gzip member of its own. The reader goes through an archive once: it inflates piece by piece, takes a
record's length from its Content-Length and checks the payload's SHA-1 digest while the payload passes by.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.ragged import small_batches
from cardlens.llm.store import open_store, save_table, shared_folder
from cardlens.session import ship_package
from cardlens.sources.tables import table_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK = 1 << 16


class DamagedRecordError(ValueError):
    """A record is cut short, or its payload does not have the digest that its header gives."""


def _headers(first: str, fields: dict) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One compressed record. A revisit keeps the page's HTTP header, which has the payload's length, and no payload."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no time of capture
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(_headers("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


class Inflated:
    """The contents of a file of gzip members as one stream that is never held whole."""

    def __init__(self, source):
        self.source, self.packed, self.ready, self.member = source, b"", b"", None

    def more(self) -> bool:
        """Inflate a further piece; false at the end of the file."""
        while True:
            if not self.packed:
                self.packed = self.source.read(BLOCK)
                if not self.packed:
                    if self.member is not None:
                        raise DamagedRecordError("the archive ends inside a record")
                    return False
            self.member = self.member or zlib.decompressobj(wbits=31)
            piece = self.member.decompress(self.packed, BLOCK)
            self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if self.member.eof:
                self.member = None
            if piece:
                self.ready += piece
                return True

    def until(self, end: bytes) -> bytes:
        """Everything up to and with ``end``; empty at the end of the file."""
        at = self.ready.find(end)
        while at < 0:
            seen = max(0, len(self.ready) - len(end))
            if not self.more():
                if self.ready:
                    raise DamagedRecordError("the archive ends inside a header")
                return b""
            at = self.ready.find(end, seen)
        out, self.ready = self.ready[: at + len(end)], self.ready[at + len(end) :]
        return out

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, piece by piece."""
        while size:
            if not self.ready and not self.more():
                raise DamagedRecordError("the archive ends inside a record")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode().split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines if line)}


def read_records(source) -> Iterator[dict]:
    """The records of an open archive in order: header fields, payload length and digest, and the payload as text.

    ``payload`` is None for a revisit. ``payload_bytes`` and ``payload_digest`` (hex) are of the full payload also then.
    """
    stream = Inflated(source)
    while head := stream.until(b"\r\n\r\n"):
        fields = _fields(head)
        http = stream.until(b"\r\n\r\n")
        size, left = int(_fields(http)["content-length"]), int(fields["content-length"]) - len(http)
        digest, parts = hashlib.sha1(), []
        for piece in stream.pieces(left):
            digest.update(piece)
            parts.append(piece)
        stated = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        response = fields["warc-type"] == "response"
        if response and (left != size or digest.hexdigest() != stated):
            raise DamagedRecordError(f"the payload of {fields['warc-record-id']} does not match its header")
        if b"".join(stream.pieces(4)) != b"\r\n\r\n":
            raise DamagedRecordError("a record is longer than its header says")
        yield {"fields": fields, "payload_bytes": size, "payload_digest": stated, "payload": b"".join(parts).decode() if response else None}


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 1000) -> DataFrame:
    """page_id, url, html and ``refers_to``: the largest page_id with the same payload, null for that page itself.

    Payloads shorter than ``least_bytes``, and those that no page with an id has, refer to nothing. A null html is
    empty. Groups of copies are reduced to their largest id before the join. Short pages get a key of their own in it, so
    they do not meet in one task.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    digests = rows.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1(F.encode("html", "utf-8")).alias("digest"))
    copies = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    no_copies = F.concat(F.lit("short "), F.monotonically_increasing_id())
    return rows.withColumn("digest", F.when(F.octet_length("html") >= least_bytes, F.sha1(F.encode("html", "utf-8"))).otherwise(no_copies)).join(
        save_table(copies.drop("n"), "copied-payloads"), "digest", "left"
    ).select("page_id", "url", "html", F.when(F.col("page_id").eqNullSafe(F.col("refers_to")), None).otherwise(F.col("refers_to")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages of ``with_revisits``, one archive per partition; returns path and n_records of each archive."""
    ship_package(pages.sparkSession)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        sink, count, path = None, 0, f"{base}/{uuid.uuid4().hex}.warc.gz"
        for batch in small_batches(batches, 2):
            if sink is None:
                store.create_dir(base, recursive=True)
                sink = store.open_output_stream(path, compression=None)
            for page_id, url, html, refers_to in zip(*(x.to_pylist() for x in batch.columns)):
                sink.write(record(page_id, url, html.encode(), refers_to))
                count += 1
        if sink:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, n_records long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives: page_id, payload_bytes, payload_digest, record_type, refers_to, url, html.

    ``html`` is null for a revisit. A damaged record raises ``DamagedRecordError``.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"]
        schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()])))
        number = lambda x: None if x is None else int(x)
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with store.open_input_stream(path, compression=None) as source:
                rows, size = [], 0
                for x in read_records(source):
                    f = x["fields"]
                    rows.append((number(f.get("page-id")), x["payload_bytes"], x["payload_digest"], f["warc-type"], number(f.get("refers-to-page-id")), f.get("warc-target-uri"), x["payload"]))
                    size += len(x["payload"] or "")
                    if size > 8 << 20 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)

    spread = archives.repartition(max(1, archives.count()), "path")
    return spread.select("path").mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string")


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages and list the records as read back from the archives."""
    folder = shared_folder(spark, "archives")
    pages = with_revisits(spark.read.parquet(table_path(data_dir, "pages")))
    archives = save_table(write_archives(pages, folder), "archive-list")
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
