"""Web archives in which a payload is stored once and its repeats refer to it."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "page_id long, record_type string, url string, payload_digest string, payload_bytes long, "
    "refers_to long, payload binary"
)
ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"
# Payloads of fewer bytes than the first number share a file with as many others as the second says,
# so that no archive holds more than 256 MB, unless a single page does.
RECORDS_BY_SIZE = ((1 << 16, 4000), (1 << 22, 64), (1 << 31, 1))


def repeated_payloads(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """digest and size of each payload of several ``pages`` (page_id, digest, size), and holder, the page that stores it.

    The holder is the largest page_id; payloads of pages without an id only have none.
    Payloads of less than ``min_bytes`` bytes are left out.
    """
    large = pages.where(F.col("size") >= min_bytes)
    originals = large.groupBy("digest", "size").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
    return originals.where("n > 1 AND holder IS NOT NULL").drop("n")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000, records_by_size: tuple = RECORDS_BY_SIZE) -> None:
    """Write one WARC/1.1 record for each page of ``pages`` (page_id, url, html) into new gzip files in ``path``.

    The payload is the html in UTF-8, empty if null. A repeated payload is written once,
    and the other pages get revisit records that refer to it. Rows that repeat both the
    page_id and the payload of its holder are stored as they are, and so are payloads
    that only pages without an id have; such pages get a random record id. Files are written by
    Spark's text writer, whose line separator is the end of a record, so a failed task
    leaves no half archive. Long pages go to archives with fewer records. Other columns are ignored.
    """
    shown = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "").alias("url"), "html")
    payload = F.coalesce(F.col("html"), F.lit(""))
    shown = shown.withColumns({"size": F.octet_length(payload), "digest": F.sha1(payload.cast("binary"))})
    resolved = shown.join(repeated_payloads(shown, min_bytes), ["digest", "size"], "left")
    again = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length(payload),
        F.lit(CRLF * 2),
    )
    record_id = lambda page_id: F.concat(F.lit(f"<{ID_PREFIX}"), page_id, F.lit(">"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.coalesce(record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(header("WARC-Target-URI", F.col("url")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(header("WARC-Refers-To", record_id(F.col("holder"))), header("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", F.octet_length(http) + F.when(again, 0).otherwise(F.octet_length(payload))),
        F.lit(CRLF),
        http,
        F.when(again, "").otherwise(payload),
    )
    smallest = 0
    for size, records in records_by_size:
        # Both sides of the join are cut to these sizes, so each page is dealt and written once.
        some = resolved.where((F.col("size") >= smallest) & (F.col("size") < size)).select(record.alias("value"))
        writer = some.write.mode("append" if smallest else "error").option("maxRecordsPerFile", records)
        writer.text(path, compression="gzip", lineSep=CRLF * 2)
        smallest = size


def parse_records(archive: bytes) -> Iterator[tuple]:
    """The records of one gzip archive, as values of RECORD_SCHEMA."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(archive))
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"a record begins with {line[:40]!r}")
        fields = _header(stream)
        http = stream.tell()
        length = int(_header(stream)["content-length"])
        size = int(fields["content-length"]) - (stream.tell() - http)
        payload = stream.read(size)
        if len(payload) != size or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} is cut off")
        refers_to = fields.get("warc-refers-to")
        kind = fields["warc-type"]
        yield (
            _page(fields["warc-record-id"]),
            kind,
            fields.get("warc-target-uri"),
            fields["warc-payload-digest"].removeprefix("sha1:"),
            length,
            refers_to and _page(refers_to),
            None if kind == "revisit" else payload,
        )


def _header(stream: gzip.GzipFile) -> dict[str, str]:
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, found, value = line.decode().rstrip("\r\n").partition(": ")
        if found:
            fields[name.lower()] = value
    return fields


def _page(record_id: str) -> int | None:
    name = record_id.strip("<>")
    return int(name.removeprefix(ID_PREFIX)) if name.startswith(ID_PREFIX) else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``, with columns as in RECORD_SCHEMA.

    A revisit has a null payload; payload_bytes and payload_digest are those of the
    payload that it refers to.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in parse_records(archive.as_py()):
                    rows.append(record)
                    size += len(record[-1] or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)
