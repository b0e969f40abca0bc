"""Write pages to WARC archives, and read archives back without trusting what pages contain.

A record begins with a magic line, but a page may contain that line too. So
every place that looks like a record start is a candidate only: its header says
where the next record must start. The candidates reached from the start of the
file through these links are the records. They are found by pointer jumping,
which doubles the length of all links in each round and so follows a chain of n
records in log2(n) rounds. Archives can be read in splits, by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.config import new_work_dir
from presswork.llm.stored import stored
from presswork.llm.words import read_table
from presswork.operators.joins import broadcast_if_small

MAGIC = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
# Payloads from this size on are stored once; further pages with the same bytes refer to the first.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 4096
COMPRESSION = "gzip"

_CANDIDATE = (
    "file string, block long, at long, size long, next long, header_bytes long, content_bytes long,"
    " page_id long, record_type string, refers_to long, digest string, payload_bytes long, chunk string"
)
_FIELDS = {b"warc-record-id", b"warc-refers-to", b"warc-type", b"warc-payload-digest", b"x-payload-bytes", b"content-length"}


def write_archives(pages: DataFrame, path: str, compression: str = COMPRESSION) -> None:
    """Write one record for each row of ``(page_id, url, html)`` below ``path``.

    A null html is an empty payload. Of pages with equal payloads of at least
    100 bytes, the one with the smallest id holds the bytes, and the others are
    revisit records that refer to it; rows that repeat that id hold them too.
    """
    sized = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")}
    )
    repeated = (
        sized.filter(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    joined = sized.join(broadcast_if_small(stored(repeated)), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.col("first").isNotNull())

    def header(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), F.coalesce(value.cast("string"), F.lit("")), F.lit("\r\n"))

    def record_id(page) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit(MAGIC),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.col("page_id"))),
        header("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header("X-Payload-Bytes", F.col("bytes")),
        F.when(revisit, header("WARC-Refers-To", record_id(F.col("first")))).otherwise(""),
        F.lit("Content-Type: text/html\r\n"),
        header("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    joined.select(record).write.options(lineSep=RECORD_END, maxRecordsPerFile=RECORDS_PER_FILE, compression=compression).text(path)


def _number(value: bytes | None) -> int | None:
    digits = (value or b"").rpartition(b":")[2].strip(b"<> ")
    return int(digits) if digits.lstrip(b"-").isdigit() and len(digits) < 20 else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read what follows each magic line as a header; places are counted from the start of the split."""
    place, split = 0, None
    names = [f.split()[0] for f in _CANDIDATE.split(",")]
    for batch in batches:
        rows = []
        for file, block, chunk in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, block) != split:
                place, split = 0, (file, block)
            head, blank, _ = chunk.partition(b"\r\n\r\n")
            lines = (line.partition(b":") for line in head.split(b"\r\n")) if blank else ()
            found = {k: v.strip() for name, _, v in lines if (k := name.lower()) in _FIELDS}
            length, size = _number(found.get(b"content-length")), len(chunk) + len(MAGIC)
            header = len(head) + len(RECORD_END)
            follows = None if length is None else place + header + length + len(RECORD_END) + len(MAGIC)
            rows.append((
                file, block, place, size, follows, header, length,
                _number(found.get(b"warc-record-id")), found.get(b"warc-type", b"").decode("latin-1"), _number(found.get(b"warc-refers-to")),
                found.get(b"warc-payload-digest", b"").decode("latin-1").removeprefix("sha256:"), _number(found.get(b"x-payload-bytes")),
            ))
            place += size
        columns = [list(c) for c in zip(*rows)] or [[] for _ in names[:-1]]
        kinds = [pa.string() if n in ("file", "record_type", "digest") else pa.int64() for n in names[:-1]]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays([*arrays, batch.column(2).cast(pa.string(), safe=False)], names=names)


def follow_links(candidates: DataFrame, first: int) -> DataFrame:
    """The rows of ``(file, at, next)`` that are reached from place ``first`` of their file."""
    nodes = stored(candidates.select("file", "at", "next", (F.col("at") == first).alias("reached")))
    while nodes.filter("reached and next is not null").limit(1).count():
        ahead = nodes.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        marked = nodes.filter("reached").select("file", F.col("next").alias("at"), F.lit(True).alias("now"))
        nodes = stored(
            nodes.join(marked, ["file", "at"], "left")
            .join(ahead, ["file", "next"], "left")
            .select("file", "at", F.col("after").alias("next"), (F.col("reached") | F.coalesce("now", F.lit(False))).alias("reached"))
        )
    return nodes.filter("reached").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``: ``(page_id, record_type, refers_to, digest, payload_bytes, payload)``.

    ``digest`` and ``payload_bytes`` of a response are taken from the bytes
    read; a revisit has the values that its header names, and no payload.
    Records behind a damaged one can't be reached and are left out.
    """
    chunks = spark.read.option("lineSep", MAGIC).text(path)
    split = ("_metadata.file_path", "_metadata.file_block_start")
    parsed = chunks.select(*split, F.col("value").cast("binary")).mapInArrow(_candidates, _CANDIDATE)

    # A split starts where those before it end.
    narrow = stored(parsed.select("file", "block", "at", "size", "next"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = narrow.groupBy("file", "block").agg(F.sum("size").alias("size")).select(
        "file", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")
    )
    placed = narrow.join(starts, ["file", "block"]).select(
        "file", "block", F.col("at").alias("in_split"), (F.col("start") + F.col("at")).alias("at"), (F.col("start") + F.col("next")).alias("next")
    )
    placed = stored(placed)
    records = follow_links(placed, len(MAGIC)).withColumn("record", F.col("at"))

    # What lies between one record and the next belongs to the first, magic lines included.
    so_far = Window.partitionBy("file").orderBy("at")
    owned = (
        placed.join(records, ["file", "at"], "left")
        .withColumn("record", F.last("record", ignorenulls=True).over(so_far))
        .filter("record is not null")
        .withColumn("parts", F.count("*").over(Window.partitionBy("file", "record")))
        .select("file", "block", F.col("in_split").alias("at"), "record", (F.col("record") == F.col("at")).alias("head"), "parts")
    )
    fields = ["header_bytes", "content_bytes", "page_id", "record_type", "refers_to", "digest", "payload_bytes"]
    rows = parsed.drop("size", "next").join(owned, ["file", "block", "at"])
    whole = rows.filter("parts = 1").select(*fields, "chunk")
    pieces = F.sort_array(F.collect_list(F.struct("block", "at", "chunk")))
    joined = (
        rows.filter("parts > 1")
        .groupBy("file", "record")
        .agg(*(F.max(F.when(F.col("head"), F.col(f))).alias(f) for f in fields), F.array_join(F.transform(pieces, lambda p: p.chunk), MAGIC).alias("chunk"))
        .select(*fields, "chunk")
    )
    payload = F.substring(F.col("chunk").cast("binary"), F.col("header_bytes").cast("int") + 1, F.col("content_bytes").cast("int"))
    response = F.col("record_type") != "revisit"
    return whole.union(joined).withColumn("payload", F.when(response, payload)).select(
        "page_id",
        "record_type",
        "refers_to",
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("digest"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        "payload",
    )


def archive_pages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write every page of ``pages`` to archives in the shared folder, read them back, and describe each record."""
    path = path or new_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
