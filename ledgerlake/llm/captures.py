"""Web archives (WARC 1.1): written from a table of pages, read back as one row per capture.

A capture is three records: the request, the response and metadata. Request and
metadata name the response they belong to in ``WARC-Concurrent-To``. A payload that
an earlier page already has is not stored again: its record is a revisit.

Archives are written by Spark's text writer, whose line separator is the blank lines
that end a record, so they land complete or not at all on any file system. Records
are read in a stream, one at a time, and joined through their identifiers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.staging import materialize, sent_if_small

_END = "\r\n\r\n"
KINDS = ("request", "response", "revisit", "metadata")
#: Records in one archive file at most; readers open a file as a whole.
RECORDS_PER_FILE = 30_000
#: A table of repeated payloads up to this many rows (about 20 MB) is sent to all tasks.
BROADCAST_REPEATS = 200_000
_BATCH_BYTES = 8 << 20
_RECORDS = (
    "record_id string, concurrent_to string, type string, uri string, page_id long, refers_to long,"
    " payload_bytes long, payload_digest string, payload binary"
)


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a payload as archives spell it: 32 letters and digits of base 32."""
    digits = F.sha1(payload)
    # Five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_captures(
    pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0
) -> None:
    """Write a request, a response or revisit, and a metadata record for every row.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the smallest
    id holds the response and all others revisit it. A null payload is empty; a null
    address is left out. Every row is a capture of its own, also if it repeats
    another; a row without an id revisits any page that has its payload and an id.
    """
    pages = pages.select(
        F.col(id).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload")
    ).withColumn("digest", sha1_base32(F.col("payload")))
    repeats = (
        pages.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"))
        .where("pages > 1 and first_page is not null").select("digest", "first_page")
    )
    repeats = sent_if_small(materialize(repeats), BROADCAST_REPEATS)
    revisits = F.coalesce(~F.col("first_page").eqNullSafe(F.col("page_id")) & F.col("first_page").isNotNull(), F.lit(False))
    captures = pages.join(repeats, "digest", "left").withColumns({"revisits": revisits, "capture": F.expr("uuid()")})

    # Line breaks would end a header early.
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    response_id = F.concat(F.lit("<urn:uuid:"), "capture", F.lit(">"))

    def record(kind: Column | str, block: Column, content: str, *headers: Column) -> Column:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        lines = [
            F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Date: "), date),
            F.concat(F.lit("WARC-Target-URI: "), uri), *headers, F.lit(f"Content-Type: {content}"),
            F.concat(F.lit("Content-Length: "), F.octet_length(block)),
        ]
        return F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)

    def beside(kind: str, block: Column, content: str) -> Column:
        own = F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), F.regexp_replace(F.md5(F.concat("capture", F.lit(kind))), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))
        return record(kind, block, content, own, F.concat(F.lit("WARC-Concurrent-To: "), response_id))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(_END)
    )
    response = record(
        F.when(F.col("revisits"), "revisit").otherwise("response"),
        F.when(F.col("revisits"), http).otherwise(F.concat(http, "payload")),
        "application/http; msgtype=response",
        F.concat(F.lit("WARC-Record-ID: "), response_id),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(F.col("revisits"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
    )
    request = F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1" + _END))
    fields = F.concat_ws(
        "\r\n", F.concat(F.lit("page: "), "page_id"), F.when(F.col("revisits"), F.concat(F.lit("revisits-page: "), "first_page"))
    )
    records = F.array(
        beside("request", request, "application/http; msgtype=request"), response, beside("metadata", fields, "application/warc-fields")
    )
    captures.select(F.explode(records)).write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        folder, compression="gzip", lineSep=_END
    )


def read_records(spark: SparkSession, folder: str, kinds: Sequence[str] = KINDS) -> DataFrame:
    """The records of the archives in ``folder`` that are of ``kinds``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload: measured on
    what a response holds, and as declared by a revisit, which holds none.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(lambda batches: _records(batches, kinds), _RECORDS)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per capture: its ``page_id``, and ``request``, ``response`` and ``metadata`` as nested records.

    Request and metadata are null where an archive lacks them; records that belong
    to no response are left out.
    """
    def records(name: str, key: str, *kinds: str) -> DataFrame:
        found = read_records(spark, folder, kinds)
        return found.select(F.col(key).alias("id"), F.struct(*[c for c in found.columns if c != "concurrent_to"]).alias(name))

    return (
        records("response", "record_id", "response", "revisit")
        .join(records("request", "concurrent_to", "request"), "id", "left")
        .join(records("metadata", "concurrent_to", "metadata"), "id", "left")
        .select(F.col("metadata.page_id").alias("page_id"), "request", "response", "metadata")
    )


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank line, names in lower case."""
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.strip().decode()
    return found


def read_archive(stream: io.BufferedIOBase, kinds: Sequence[str] = KINDS) -> Iterator[tuple]:
    """The records of one uncompressed archive that are of ``kinds``, as in :func:`read_records`."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = _headers(stream)
        block = stream.read(int(headers["content-length"]))
        kind, payload, n_bytes, digest, page, earlier = headers["warc-type"], None, None, None, None, None
        if kind not in kinds:
            continue
        if kind in ("response", "revisit"):
            http, _, body = block.partition(_END.encode())
            if kind == "response":
                payload, n_bytes = body, len(body)
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
            else:
                n_bytes = int(_headers(io.BytesIO(http.partition(b"\r\n")[2])).get("content-length", 0))
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
        elif kind == "metadata":
            fields = _headers(io.BytesIO(block))
            page, earlier = (int(fields[k]) if k in fields else None for k in ("page", "revisits-page"))
        uri = headers.get("warc-target-uri")
        yield headers["warc-record-id"], headers.get("warc-concurrent-to"), kind, uri, page, earlier, n_bytes, digest, payload


def _records(batches: Iterator[pa.RecordBatch], kinds: Sequence[str]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _RECORDS.split(",")]
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, types[c.split()[1]]) for n, c in zip(names, _RECORDS.split(","), strict=True)])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    for content in (x for b in batches for x in b.column(0)):
        rows, size = [], 0
        for row in read_archive(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))), kinds):
            rows.append(row)
            size += 500 + len(row[-1] or b"")
            if size > _BATCH_BYTES:
                yield batch(rows)
                rows, size = [], 0
        if rows:
            yield batch(rows)
