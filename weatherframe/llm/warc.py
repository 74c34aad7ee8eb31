"""WARC archives: writing captures, and putting them together again on reading.

A capture is a request, a response and a metadata record; the other two name
the response in WARC-Concurrent-To. Of captures with equal payloads, one holds
the payload and the others are revisit records that refer to it. Archives are
written and read by Spark's text source, so they can lie in any store, and a task
holds no more of a file than the record at hand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.llm.batches import bound_batches
from weatherframe.session import fresh_path, materialize
from weatherframe.sources.tables import read_table

# Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 4000
BATCH_BYTES = 4 << 20
END = "\r\n"
# What stands between two records and before every record.
BETWEEN = b"\r\n\r\nWARC/1."
FIRST = b"WARC/1."

RECORD = (
    "id string, type string, concurrent_to string, refers_to string, uri string, digest string, "
    "block binary, payload binary"
)


def _id(row: Column, kind: str) -> Column:
    name = F.md5(F.concat_ws(":", row.cast("string"), F.lit(kind)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """One record without the two line ends behind it; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{END}{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in headers.items()]
    length = F.concat(F.lit(f"{END}Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.lit("WARC/1.1"), *[F.coalesce(line, F.lit("")) for line in lines], length, F.lit(END * 2), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a capture for every row of ``page_id, url, html``; a null html is an empty payload.

    Of long equal payloads, the row with the largest ``page_id`` holds the payload. Ids may be null or
    recur. Rows are told apart by their place in the table, so ``pages`` must be one that gives its
    rows in the same order again, such as a stored one.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.monotonically_increasing_id().alias("row"))
    shared = (
        pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max(F.struct("page_id", "row")).alias("last"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", F.col("last.row").alias("holder"))
    )
    pages = pages.join(shared, "digest", "left")
    page, again = F.col("row"), F.col("holder") != F.col("row")
    common = {
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"\s", "%20"),
    }
    beside = common | {"WARC-Concurrent-To": _id(page, "response")}
    reply = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END * 2}"
    response = {
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": _id(page, "response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(again, _id(F.col("holder"), "response")),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": "application/http; msgtype=response",
    }
    host = F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1)
    records = [
        _record(
            {"WARC-Type": "request", "WARC-Record-ID": _id(page, "request"), "Content-Type": "application/http; msgtype=request"} | beside,
            F.concat(F.lit("GET / HTTP/1.1" + END + "Host: "), host, F.lit(END * 2)),
        ),
        _record(response | common, F.concat(F.lit(reply), F.when(again, "").otherwise(F.col("payload")))),
        _record(
            {"WARC-Type": "metadata", "WARC-Record-ID": _id(page, "metadata"), "Content-Type": "application/warc-fields"} | beside,
            F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(END)),
        ),
    ]
    text = pages.select(F.concat_ws(END * 2, *records))
    writer = text.write.option("lineSep", END * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_record(record: bytes) -> dict:
    """The fields of a record that begins behind ``FIRST``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split(END)[1:]
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    block = rest[: int(headers["content-length"])]
    http = headers.get("content-type", "").startswith("application/http")
    return {
        "id": headers.get("warc-record-id"),
        "type": headers.get("warc-type"),
        "concurrent_to": headers.get("warc-concurrent-to"),
        "refers_to": headers.get("warc-refers-to"),
        "uri": headers.get("warc-target-uri"),
        "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "block": None if http else block,
        "payload": block.partition(b"\r\n\r\n")[2] if http else None,
    }


def whole_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[bytes]:
    """Records from the pieces of files (name, content) that ``BETWEEN`` separates.

    A block may hold the separator itself, so pieces are joined until a record has its length. One
    that its file cuts short is left out.
    """
    file, parts, missing = None, [], 0
    for name, piece in pieces:
        if name != file:
            file, parts = name, []
            piece = piece.removeprefix(FIRST)
        if parts:
            parts += [BETWEEN, piece]
            missing -= len(BETWEEN) + len(piece)
        else:
            head = piece.find(b"\r\n\r\n")
            length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", piece[:head]) if head >= 0 else None
            if not length:
                continue
            parts, missing = [piece], int(length[1]) - (len(piece) - head - 4)
        if missing <= 0:
            yield b"".join(parts)
            parts = []


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, compressed or not."""
    schema = pa.schema(
        [(c.split()[0], pa.binary() if c.endswith("binary") else pa.string()) for c in RECORD.split(", ")]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((name.as_py(), piece.as_py()) for batch in batches for name, piece in zip(*batch.columns))
        rows, size = [], 0
        for record in map(parse_record, whole_records(pieces)):
            rows.append(record)
            size += 1000 + len(record["payload"] or b"")
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    bound_batches(spark)
    pieces = spark.read.option("lineSep", BETWEEN.decode()).text(path)
    return pieces.select("_metadata.file_name", F.col("value").cast("binary")).mapInArrow(parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """``id, response, request, metadata``: one nested row per capture.

    A record belongs to the one that it is concurrent to, or begins a capture. Parts that an
    archive lacks are null.
    """
    whole = F.struct("type", "uri", "digest", "refers_to", "payload")

    def part(kinds: str, value: Column) -> Column:
        return F.first(F.when(F.col("type").isin(*kinds.split()), value), ignorenulls=True)

    return records.groupBy(F.coalesce("concurrent_to", "id").alias("id")).agg(
        part("response revisit", whole).alias("response"),
        part("request", F.struct("id", "uri")).alias("request"),
        part("metadata", F.struct("id", F.col("block").cast("string").alias("fields"))).alias("metadata"),
    )


def archived(pages: DataFrame, path: str) -> DataFrame:
    """Archive pages at ``path``, read the archives back, and tell how each payload was stored.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to`` for every row.
    """
    write_archives(pages, path)
    found = captures(read_records(pages.sparkSession, path)).select(
        "id",
        F.regexp_extract("metadata.fields", r"page_id: (-?\d*)", 1).try_cast("long").alias("page_id"),
        F.octet_length("response.payload").cast("long").alias("stored_bytes"),
        F.when(F.col("response.type") == "response", F.sha1("response.payload")).otherwise(F.col("response.digest")).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("response.refers_to").alias("holder"),
    )
    found = materialize(found, "captures")
    holders = found.where("record_type = 'response'").select(
        F.col("id").alias("holder"), F.col("page_id").alias("refers_to"), F.col("stored_bytes").alias("held_bytes")
    )
    return found.join(holders, "holder", "left").select(
        "page_id", F.coalesce("held_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every page of ``pages`` is stored in web archives."""
    return archived(read_table(spark, tables_dir, "pages"), fresh_path(spark, "archives"))
