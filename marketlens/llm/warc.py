"""WARC archives: written by Spark's text writer, read record by record.

Each record is one gzip member.  Gzip ends a member with the record's size, whose
last byte is zero below 16 MiB; an empty member after a larger record restores
that.  So the text writer can put the last zero byte as its line separator, and
archives go wherever Spark can write.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
DATE = "1970-01-01T00:00:00Z"


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """A response record, or a revisit record without the payload if it ``refers_to`` another page."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None) + "\r\n"
    member = gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def inflate(archive: bytes) -> Iterator[bytes]:
    """The text of an archive's gzip members, a chunk at a time; a cut-off member raises."""
    at = 0
    while at < len(archive):
        member = zlib.decompressobj(31)
        while not member.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            data = member.unconsumed_tail or archive[at : at + CHUNK]
            at += 0 if member.unconsumed_tail else len(data)
            if out := member.decompress(data, 1 << 20):
                yield out
        at -= len(member.unused_data)


def parse_fields(head: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC fields, HTTP fields, payload) of each record in order, framed by its content length, digests verified."""
    chunks, held = inflate(archive), bytearray()

    def more() -> None:
        held.extend(next(chunks, b"") or b"")

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            size = len(held)
            more()
            if len(held) == size:
                if held.strip():
                    raise ValueError("the archive ends within a header")
                return
        fields = parse_fields(bytes(held[:end]))
        stop = end + 4 + int(fields["content-length"])
        while len(held) < stop + 4:
            size = len(held)
            more()
            if len(held) == size:
                raise ValueError("the archive ends within a block")
        block = bytes(held[end + 4 : stop])
        del held[: stop + 4]
        http, _, payload = block.partition(b"\r\n\r\n")
        if fields["warc-block-digest"] != f"sha1:{digest(block)}" or fields["warc-type"] == "response" and fields["warc-payload-digest"] != f"sha1:{digest(payload)}":
            raise ValueError(f"digest mismatch in {fields['warc-record-id']}")
        yield fields, parse_fields(http), payload


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0, records_per_file: int = 5000) -> None:
    """Write one record per row into new archives under ``folder``.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the
    largest id is the response and the others are revisits that refer to it.
    Smaller payloads, rows that repeat that id and rows without an id are
    responses.  A missing payload is empty.
    """
    rows = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    keys = rows.where(F.length("payload") >= min_bytes).select("page_id", F.unhex(F.sha1("payload")).alias("sha1"))
    largest = keys.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(largest, "sha1").where("page_id < refers_to").groupBy("page_id", "sha1").agg(F.max("refers_to").alias("refers_to"))

    @F.pandas_udf("binary")
    def record(ids: pd.Series, urls: pd.Series, payloads: pd.Series, targets: pd.Series) -> pd.Series:
        whole = lambda x: None if pd.isna(x) else int(x)
        return pd.Series([record_bytes(whole(i), u, p, whole(t))[:-1] for i, u, p, t in zip(ids, urls, payloads, targets)], dtype=object)

    told = rows.withColumn("sha1", F.unhex(F.sha1("payload"))).join(revisits, ["page_id", "sha1"], "left")
    exact = lambda name: F.col(name).cast("decimal(20,0)").cast("string")
    lines = told.select(record(exact("page_id"), "url", "payload", exact("refers_to")).cast("string").alias("value"))
    lines.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(folder)


def read_archives(spark, folder: str) -> DataFrame:
    """Every record of the archives under ``folder``: page_id, url, record_type, refers_to, payload size, digest and payload."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda name: int(name[10:-1]) if name and name[10:-1] else None
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for fields, http, payload in read_records(archive):
                    rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], number(fields.get("warc-refers-to")),
                                 int(http["content-length"]), fields["warc-payload-digest"][5:], payload))
                    size += len(payload)
                    if size > 8_000_000:
                        yield frame(rows)
                        rows, size = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"], dtype=object)
        return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(read, RECORD)
