"""Write web captures to WARC archives and read them back as one nested row a capture.

A capture is a transaction of three records: the response (or a revisit, if an equal payload is kept
elsewhere), the request, and metadata. The latter two name the first as concurrent to them; the reader
joins them through that. Each record is a gzip member of its own, as archive tools expect.

A payload of at least `MIN_REVISIT` bytes is written once, by the page with the smallest id that has it;
others revisit it. Null html is an empty payload. Repeated rows are captures of their own, each a response
if its id is the smallest. A payload that only pages without an id have is written by each of them.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import table, text_slices
from tributary.session import scratch_path

MIN_REVISIT = 100
#: Runs of captures in one archive, at most. A run has some 2 MiB of payload (or one longer payload), so an
#: archive's size is bounded; the reader holds one archive at a time.
ARCHIVE_RUNS = 64
#: Packed bytes handed to the unpacker at once.
UNPACK_BYTES = 16 << 10
DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = (
    "record_id string, concurrent_to string, type string, uri string, date string, fields map<string,string>, "
    "payload_bytes long, payload_digest string, payload binary"
)


def warc_record(kind: str, record_id: str, block: bytes, **fields: str | None) -> bytes:
    """One record as a gzip member. Names in `fields` are written with dashes; those that are None are left out."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{record_id}>"} | {k.replace("_", "-"): v for k, v in fields.items() if v is not None}
    lines = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in head.items())
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n") + packer.flush()


def capture_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, place: str, date: str = DATE) -> list[bytes]:
    """The records of one capture; `place` is unlike any other capture's."""
    first, request, about = (str(uuid.uuid5(uuid.NAMESPACE_URL, f"{place}/{x}")) for x in ("response", "request", "metadata"))
    common = {"WARC_Target_URI": url, "WARC_Date": date}
    try:
        parts = urlsplit(url or "")
    except ValueError:  # a host that no server can have
        parts = urlsplit("")
    ask = f"GET {parts.path or '/'} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n"
    notes = {"page-id": page_id, "payload-length": len(payload), "refers-to-page": refers_to}
    notes_block = "".join(f"{k}: {v}\r\n" for k, v in notes.items() if v is not None).encode()
    kind, block = ("response", HTTP + payload) if refers_to is None else ("revisit", HTTP)
    return [
        warc_record(kind, first, block, **common, WARC_Payload_Digest=f"sha256:{digest}", WARC_Profile=PROFILE if refers_to is not None else None,
                    Content_Type="application/http; msgtype=response"),
        warc_record("request", request, ask.encode(), **common, WARC_Concurrent_To=f"<urn:uuid:{first}>", Content_Type="application/http; msgtype=request"),
        warc_record("metadata", about, notes_block, **common, WARC_Concurrent_To=f"<urn:uuid:{first}>", Content_Type="application/warc-fields"),
    ]


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages (page_id, url, html) to archives in the new folder `path`.

    Spark's text writer commits the files, so lost tasks leave nothing behind. It ends each value, a run of
    captures, with a separator; a gzip member ends with a zero byte (its length's highest), which serves as
    that separator.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    long_ = F.octet_length("html") >= MIN_REVISIT
    kept = rows.where(long_).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    refers = F.when(long_ & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = rows.join(kept, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "html"):
            run = []
            for row in batch.to_pylist():
                run += capture_records(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], f"{path}/{part}/{made}")
                made += 1
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(run)[:-1]], pa.binary())], names=["value"])

    members = rows.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", ARCHIVE_RUNS).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of an archive."""
    packed, at = memoryview(archive), 0
    while at < len(packed):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof and at < len(packed):
            piece = packed[at : at + UNPACK_BYTES]
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        record = b"".join(parts)
        if record:
            head, _, rest = record.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
            fields = {k.lower(): v for k, v in fields.items()}
            yield fields, rest[: int(fields["content-length"])]


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row a record; digest and length are those of the payload found, null where a record has none."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "concurrent_to", "type", "uri", "date", "fields", "payload_bytes", "payload_digest", "payload"]
        kinds = [*[pa.string()] * 5, pa.map_(pa.string(), pa.string()), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for head, block in parse_records(content.as_buffer()):
                    payload, notes = None, {}
                    if head["warc-type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                    elif head["warc-type"] == "metadata":
                        notes = dict(x.split(": ", 1) for x in block.decode().split("\r\n") if x)
                    elif head["warc-type"] == "revisit":
                        notes = {"digest": head["warc-payload-digest"].partition(":")[2]}
                    rows.append((head["warc-record-id"], head.get("warc-concurrent-to"), head["warc-type"], head.get("warc-target-uri"), head.get("warc-date"), list(notes.items()),
                                 None if payload is None else len(payload), None if payload is None else hashlib.sha256(payload).hexdigest(), payload if with_payload else None))
                    size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row a capture: its response or revisit, its request and its metadata, each nested.

    Of several requests (or metadata records) of one capture, that with the smallest record id is taken.
    Records that belong to no response or revisit are left out.
    """
    answers = F.col("type").isin("response", "revisit")
    whole = F.struct(*[F.col(c) for c in records.columns if c != "concurrent_to"])
    side = F.struct("record_id", "uri", "date", "fields")
    return (
        records.withColumn("capture", F.when(answers, F.col("record_id")).otherwise(F.col("concurrent_to"))).where("capture is not null")
        .groupBy("capture").agg(
            F.min_by(whole, F.when(answers, F.col("record_id"))).alias("response"),
            *[F.min_by(side, F.when(F.col("type") == kind, F.col("record_id"))).alias(kind) for kind in ("request", "metadata")],
        )
        .where("response is not null").select("response", "request", "metadata")
    )


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder and report each capture as read back from them."""
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    captures = assemble_captures(read_records(pages.sparkSession, path, with_payload=False))
    notes = F.col("metadata.fields")
    return captures.select(
        notes["page-id"].cast("long").alias("page_id"),
        F.coalesce("response.payload_bytes", notes["payload-length"].cast("long")).alias("payload_bytes"),
        F.coalesce("response.payload_digest", F.col("response.fields")["digest"]).alias("payload_digest"),
        F.col("response.type").alias("record_type"), notes["refers-to-page"].cast("long").alias("refers_to"), F.col("response.uri").alias("url"),
    )


def run_archived_pages(spark: SparkSession, base: str) -> DataFrame:
    return archived_pages(table(spark, base, "pages"))
