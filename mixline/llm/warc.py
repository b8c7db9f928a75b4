"""Write web pages as WARC archives and read such archives one record at a time.

Each record is a gzip member of its own.  A page whose payload another page also
has is a short revisit record that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_READ = 1 << 16
_END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str) -> str:
    """A header can't hold line breaks."""
    return " ".join((value or "").split())


def record_bytes(kind: str, page_id: int, url: str, digest: str, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member: headers, a blank line, the payload (none for a revisit) and two line breaks."""
    block = payload if kind == "response" else b""
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>",
        "WARC-Target-URI": _line(url),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "X-Page-ID": str(page_id),
        "X-Payload-Length": str(len(payload)),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if kind == "revisit":
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["X-Refers-To-Page-ID"] = str(refers_to)
    headers |= {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(_END) + packer.flush()


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0, id_col: str = "page_id") -> None:
    """Write a record for each row (``page_id``, ``url``, ``html``) into archives below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id is the response and the others revisit it.  A null page is an empty
    payload.  Spark's text writer stores the archives, so any file system that Spark
    knows will do and a lost task leaves nothing behind.  It wants a separator
    between rows: that is the zero byte in which a gzip member of under 16 MB ends;
    after a longer one it is padding, which readers skip.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    largest = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(F.max("page_id").alias("first_id"))

    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                found = []
                for r in batch.slice(at, 100).to_pylist():
                    again = r["first_id"] is not None and r["first_id"] != r["page_id"]
                    member = record_bytes(
                        "revisit" if again else "response", r["page_id"], r["url"],
                        base64.b32encode(bytes.fromhex(r["sha"])).decode(), r["payload"], r["first_id"] if again else None,
                    )
                    found.append(member[:-1] if member[-1] == 0 else member)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    records = rows.join(largest, "sha", "left").mapInArrow(pack, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\0").option("compression", "none").text(path)


def members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Unpacks gzip members one by one from pieces of an archive, skipping zero bytes between them."""
    unpacker, parts, rest = None, [], b""
    for chunk in chunks:
        rest += chunk
        while rest:
            if unpacker is None:
                rest = rest.lstrip(b"\0")
                if not rest:
                    break
                unpacker = zlib.decompressobj(31)
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
            if not unpacker.eof:
                break
            yield b"".join(parts)
            unpacker, parts = None, []
    if unpacker is not None:
        raise ValueError("the archive ends within a record")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record; the block is framed by its content length."""
    head, gap, body = record.partition(_END)
    version, *lines = head.decode().split("\r\n")
    if not gap or not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {k: v for k, _, v in (line.partition(": ") for line in lines)}
    length = int(headers["Content-Length"])
    if body[length:] != _END:
        raise ValueError("the record's content length is wrong")
    return headers, body[:length]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (null for
    responses), ``payload_bytes``, ``payload_digest``, ``payload`` (null for
    revisits) and ``digest_ok`` (whether a response's payload has its digest).
    """
    archives = spark.read.format("binaryFile").load(path).select("content")

    def read(batches):
        for batch in batches:
            for content in batch.column("content"):
                data = content.as_buffer()
                chunks = (data.slice(at, min(_READ, data.size - at)).to_pybytes() for at in range(0, data.size, _READ))
                rows, held = [], 0
                for headers, block in map(parse_record, members(chunks)):
                    response = headers["WARC-Type"] == "response"
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append(
                        {
                            "page_id": int(headers["X-Page-ID"]), "url": headers["WARC-Target-URI"],
                            "record_type": headers["WARC-Type"],
                            "refers_to": None if response else int(headers["X-Refers-To-Page-ID"]),
                            "payload_bytes": len(block) if response else int(headers["X-Payload-Length"]),
                            "payload_digest": digest, "payload": block if response else None,
                            "digest_ok": payload_digest(block) == digest if response else None,
                        }
                    )
                    held += len(block)
                    if held > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return archives.mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
        "payload binary, digest_ok boolean",
    )


_RECORD = pa.schema(
    [
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("digest_ok", pa.bool_()),
    ]
)
