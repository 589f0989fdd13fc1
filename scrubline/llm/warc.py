"""WARC archives of crawled pages: written by Spark, read back record by record.

An archive is a series of gzip members with one record each. Pages with the
same payload are stored once: one record is the response, and the others are
revisits that name it. Spark's text writer puts the archives into any storage
that the cluster reaches; an empty gzip member, which readers pass over,
stands where it would write a line end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.storage import ship_code

#: An archive closes after so many parts, each of about so many compressed bytes.
PARTS, PART_BYTES = 8, 2 << 20

#: Compressed bytes that the reader unpacks at a time.
SLICE = 1 << 16

_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record, as a gzip member. A revisit has the response's HTTP headers and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def _packed(date: str):
    """Arrow function: pages to parts of archives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, held = [], 0
        for batch in batches:
            for page, url, html, refers_to in zip(*batch.columns, strict=True):
                payload = (html.as_py() or "").encode()
                members.append(record(page.as_py(), url.as_py(), payload, payload_digest(payload), refers_to.as_py(), date))
                held += len(members[-1])
                if held >= PART_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["part"])
                    members, held = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["part"])

    return run


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write every row of ``pages`` as a WARC record under the new folder ``path``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    largest id is the response and the others revisit it; shorter payloads are
    all responses. A null page has an empty payload. A row without an id
    revisits like others, but nothing refers to it. Rows that repeat both id
    and payload are all responses if that id is the largest.
    """
    ship_code(pages.sparkSession)
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    source = pages.select(
        F.col(id_col).cast("long").alias("page"), F.col(url_col).cast("string").alias("url"), html.alias("html")
    ).withColumn("digest", F.sha1("html"))
    # Only payloads that occur twice have anything to refer to.
    shared = (
        source.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("response"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "response")
    )
    refers_to = F.when(~F.col("page").eqNullSafe(F.col("response")), F.col("response"))
    records = source.join(shared, "digest", "left").select("page", "url", "html", refers_to.alias("refers_to"))
    parts = records.mapInArrow(_packed(date), "part binary").select(F.col("part").cast("string"))
    writer = parts.write.option("maxRecordsPerFile", PARTS).option("encoding", "ISO-8859-1")
    writer.text(path, compression="none", lineSep=_EMPTY_MEMBER.decode("latin-1"))


class Unpacked:
    """The plain bytes of a gzip file of many members, unpacked a slice at a time."""

    def __init__(self, data: memoryview):
        self.data, self.at, self.held = data, 0, bytearray()
        self.member, self.within = zlib.decompressobj(31), False

    def more(self) -> bool:
        """Unpack another slice; false at the end of the file."""
        if self.at >= len(self.data):
            if self.within:
                raise ValueError("the archive ends within a gzip member")
            return False
        piece = self.data[self.at : self.at + SLICE]
        self.held += self.member.decompress(piece)
        self.at += len(piece) - len(self.member.unused_data)
        self.within = not self.member.eof
        if self.member.eof:
            self.member = zlib.decompressobj(31)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """The bytes up to and with ``mark``, or None when nothing is left."""
        seen = 0
        while (end := self.held.find(mark, seen)) < 0:
            seen = max(0, len(self.held) - len(mark) + 1)
            if not self.more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record")
                return None
        return self.take(end + len(mark))

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes."""
        while len(self.held) < size:
            if not self.more():
                raise ValueError("the archive ends within a record")
        out = bytes(self.held[:size])
        del self.held[:size]
        return out


def read_records(data: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of each record of a WARC file, framed by its content length."""
    source = Unpacked(data)
    while (head := source.until(b"\r\n\r\n")) is not None:
        version, *lines = head.decode("utf-8").strip().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        block = source.take(int(fields["content-length"]))
        if source.take(4) != b"\r\n\r\n":
            raise ValueError("a record does not end where its length says")
        yield fields, block


def _page_of(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _read(keep_payload: bool):
    """Arrow function: whole archives to one row per page record."""

    def row(fields: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        size = re.search(rb"(?im)^content-length: *(\d+)", http)
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and (payload_digest(payload) != digest or len(payload) != int(size[1])):
            raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
        return {
            "page_id": _page_of(fields["warc-record-id"]),
            "url": fields.get("warc-target-uri"),
            "payload_bytes": int(size[1]),
            "payload_digest": digest,
            "record_type": fields["warc-type"],
            "refers_to": _page_of(fields.get("warc-refers-to")),
            "payload": payload if keep_payload and not revisit else None,
        }

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for fields, block in read_records(memoryview(content.as_buffer())):
                    if fields["warc-type"] in ("response", "revisit"):
                        rows.append(row(fields, block))
                        held += len(block) if keep_payload else 100
                    if held >= PART_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """The page records of all archives in the folder ``path``, each checked against its digest.

    Columns: page_id, url, payload_bytes, payload_digest (upper-case base32
    SHA-1), record_type, refers_to and payload (null for revisits, and for all
    unless ``keep_payload``). An archive is unpacked a slice at a time, but
    Spark hands it over whole, so keep archives well below executor memory.
    """
    ship_code(spark)
    schema = (
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read(keep_payload), schema)
