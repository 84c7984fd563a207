"""Write pages to WARC archives and read archives back, tolerating corruption."""

import base64
import gzip
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chatledger.llm.staging import (
    content_hash,
    materialize_lookup,
    sanitize_text,
    workspace,
)
from chatledger.llm.warc_records import build_record, salvage
from chatledger.llm.words import slice_batches
from chatledger.runtime import list_dir, rename

# Approximate uncompressed size at which the writer rolls over to a new archive.
ARCHIVE_BYTES = 64 << 20
# Files up to this size are read whole by Spark; larger ones are streamed by PyArrow's file systems.
WHOLE_FILE_BYTES = 128 << 20
_RECORD_OVERHEAD = 512
_BATCH_BYTES = 4 << 20

# Constants used in WARC records.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_PAGE_ID_HEADER = "X-Page-ID"

_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class SalvageResult(NamedTuple):
    """The valid records, and a log of the byte ranges (gaps) that failed validation."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisit records. Null ids sort lowest. Rows tied
    for the largest id are all responses, and share a record id if they are identical. Null html
    becomes an empty payload, a null URL becomes `about:blank`, and characters not allowed in a
    header are percent-encoded. Pages are never truncated; other columns are ignored.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    page = struct(
        col("page_id").cast("long").alias("id"), sanitize_text("url").alias("url")
    )
    payloads = pages.select(page.alias("page"), sanitize_text("html").alias("text"))
    payloads = payloads.withColumns(
        {"key": content_hash(col("text")), "size": octet_length("text")}
    )
    with workspace(spark) as scratch:
        index, metrics = scratch.keep_and_measure(
            payloads.drop("text"), mean=avg("size")
        )
        duplicates = (
            index.where(col("size") >= min_revisit_bytes)
            .groupBy("key")
            .agg(F.max("page").alias("original"), count("*").alias("copies"))
            .where(col("copies") > 1)
        )
        duplicates = materialize_lookup(
            scratch, duplicates, 96 + octet_length("original.url")
        )
        is_revisit = ~col("page.id").eqNullSafe(col("original.id"))
        members = (
            payloads.join(duplicates, "key", "left")
            .withColumn("original", when(is_revisit, col("original")))
            .select("page", "text", F.sha1("text").alias("sha1"), "original")
            .mapInArrow(
                partial(_encode_gzip_members, date, compression_level), "member binary"
            )
        )
        # Spark's text writer passes bytes through and provides the commit protocol and file system
        # support. It requires a line separator, so use the zero byte that ends each gzip member.
        records_per_file = (
            int(ARCHIVE_BYTES / ((metrics["mean"] or 0) + _RECORD_OVERHEAD)) + 1
        )
        writer = members.select(col("member").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_file).text(
            folder, "none", lineSep="\0"
        )
    for part_file in list_dir(spark, folder, "part-*.txt"):
        rename(spark, part_file, part_file.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `folder`, one row per valid record or gap.

    All rows have `file`, `offset` and `length`. Gaps (corrupt byte ranges) have `damage`, the first
    check that failed. Records have `record_type`, `record_id`, `refers_to_record`, `url`,
    `page_id`, `payload_digest`, `payload` and all `headers`. Empty files and folders yield no rows.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.format("binaryFile").load(folder)
    small_files = files.where(col("length") <= WHOLE_FILE_BYTES).select(
        "path", "content"
    )
    large_files = files.where(col("length") > WHOLE_FILE_BYTES).select(
        "path", lit(None)
    )
    headers = col("headers")
    return (
        small_files.union(large_files)
        .mapInArrow(_read_entry_batches, from_arrow_schema(_ENTRY_SCHEMA))
        .withColumns(
            {
                "record_type": headers["warc-type"],
                "record_id": headers["warc-record-id"],
                "refers_to_record": headers["warc-refers-to"],
                "url": headers["warc-target-uri"],
                "page_id": headers[_PAGE_ID_HEADER.lower()].try_cast("long"),
                "payload_digest": headers["warc-payload-digest"],
            }
        )
    )


def salvage_archives(spark: SparkSession, folder: str, target: str) -> SalvageResult:
    """Load the archives into a new Parquet table at `target` in one pass, quarantining the gaps."""
    entries = read_archives(spark, folder)
    entries = entries.withColumn(
        "kind", when(isnull("damage"), "record").otherwise("gap")
    )
    entries.write.partitionBy("kind").parquet(target)
    stored = spark.read.schema(entries.schema).parquet(target)
    return SalvageResult(
        stored.where(col("kind") == "record").drop("kind", "damage"),
        stored.where(col("kind") == "gap").select("file", "offset", "length", "damage"),
    )


def _encode_gzip_members(
    date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each page's record as a gzip member, omitting the final byte.

    That byte is the most significant byte of the record length. If it is nonzero, an empty member
    is appended first, so the omitted byte is always zero.
    """
    for batch in slice_batches(batches):
        members = []
        for row in batch.to_pylist():
            member = gzip.compress(_build_page_record(date, **row), level, mtime=0)
            members.append(
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            )
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _build_page_record(
    date: str, page: dict, text: str, sha1: str, original: dict | None
) -> bytes:
    def encode_uri(page_ref: dict) -> str:
        return quote(page_ref["url"], string.punctuation) or _PLACEHOLDER_URL

    def build_record_id(page_ref: dict) -> str:
        name = f"{encode_uri(page_ref)} {date} {page_ref['id']} {sha1}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = text.encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        _PAGE_ID_HEADER: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_head = _HTTP_HEAD.format(len(payload)).encode()
    return build_record(headers, http_head if original else http_head + payload)


def _read_entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open(path)
            ) as file:
                for entry in salvage(file):
                    rows.append({"file": path, **entry._asdict()})
                    buffered_bytes += len(entry.payload or b"") + _RECORD_OVERHEAD
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _open(path: str) -> pa.NativeFile:
    uri = quote(path.replace("s3a:", "s3:", 1), ":/@")
    file_system, fs_path = pyarrow.fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(fs_path)
