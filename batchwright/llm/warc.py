"""WARC archive I/O: a writer that deduplicates payloads and a reader that splits large files.

A ``.warc.gz`` file has no index, but each record is a separate gzip member. The reader splits files
into byte ranges. Each task scans its range for the gzip magic bytes, syncs to the first candidate
offset that decodes to valid records, and from there reads every record that starts in the range.
"""

import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    create_shared,
    map_batches,
    open_shared,
    iter_chunks,
    get_partition_id,
)
from batchwright.llm.warc_records import (
    GZIP_MAGIC,
    Record,
    compress_record,
    format_headers,
    read_record_at,
    parse_headers,
)
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.session import shuffle_partitions
from batchwright.sources.folders import Folder
from batchwright.sources.scratch import Scratch

# Extracts the page id from the record ids generated by the writer.
PAGE_ID_PATTERN = r"^<urn:page:[0-9a-f]+:(-?\d+)[:>]"

_RECORDS_SCHEMA = """
    path string, offset bigint, record_type string, record_id string, target_uri string,
    headers map<string, string>, http_headers map<string, string>, payload binary
"""

# Deflate stores incompressible data verbatim, in blocks of at most this many bytes.
_STORED_BLOCK_BYTES = 65_535
_SCAN_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a valid record."""


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row to ``folder``, one new file per task, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response, and the others as revisits that refer to it and keep only HTTP headers.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace, control
    and non-ASCII characters in URLs are percent-encoded. Duplicate rows are all written, with the
    same record type but unique record ids. A row with a null id is always a response, and large
    pages are never split. Empty input produces no files. Other columns are ignored.
    """
    payloads_df = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.coalesce(F.col(url_column), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS identity")
    target = Folder(pages.sparkSession, folder)
    target.create()
    with Scratch(pages.sparkSession, "originals") as scratch:
        counts_df = map_batches(
            _with_originals(payloads_df, min_revisit_bytes, scratch),
            _write_archive,
            "records bigint",
            folder=target.path,
            crawl=uuid.uuid4().hex,
            date=f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        )
        return counts_df.selectExpr("coalesce(sum(records), 0)").first()[0]


def read_archives(
    spark: SparkSession, path: str, *, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read each record of the ``.warc.gz`` files at ``path`` once, regardless of ``split_bytes``.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``target_uri``,
    ``headers`` and ``http_headers`` (both with lowercase keys), and ``payload``: the HTTP body, or
    the whole block for non-HTTP records. An empty folder or file yields no rows. A task that hits
    corrupt data raises ``CorruptArchiveError``, so records are never silently dropped.
    """
    files_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz").filter(
        "length > 0"
    )
    starts_expr = f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    splits_df = files_df.selectExpr("path", starts_expr).repartition(
        shuffle_partitions(spark)
    )
    return map_batches(
        splits_df, _read_splits, _RECORDS_SCHEMA, split_bytes=split_bytes
    )


def read_records_in_range(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[Record]:
    """Yield the records that start in the byte range ``[start, end)``."""
    end = min(end, file.size())
    candidates = (
        pos
        for pos in _find_gzip_offsets(file, start, end)
        if _is_record_boundary(file, pos)
    )
    offset = next(candidates, None) if start else 0
    if offset is None:
        return
    while offset < end and (record := read_record_at(file, offset)):
        yield record
        offset = record.end
    # The next split syncs using the same check, so it would silently skip an offset that fails it.
    if not _is_record_boundary(file, offset):
        raise CorruptArchiveError(f"no sound record at or soon after byte {offset}")


def _find_gzip_offsets(file: pa.NativeFile, start: int, end: int) -> Iterator[int]:
    for base in range(start, end, _SCAN_BYTES):
        window = file.read_at(min(_SCAN_BYTES, end - base) + len(GZIP_MAGIC) - 1, base)
        pos = -1
        while (pos := window.find(GZIP_MAGIC, pos + 1)) >= 0:
            yield base + pos


def _is_record_boundary(file: pa.NativeFile, start: int) -> bool:
    """Check that valid records run from ``start`` to EOF or for more than one stored block.

    A crawled archive can appear verbatim inside a payload, but only one stored block at a time.
    """
    offset = start
    while offset < min(file.size(), start + _STORED_BLOCK_BYTES + 1):
        if not (record := read_record_at(file, offset)):
            return False
        offset = record.end
    return True


def _read_splits(batches: Batches, split_bytes: int) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_file_range(
            split["path"], split["start"], split["start"] + split_bytes
        ):
            buffer.append(_as_row(split["path"], record))
            buffered_bytes += len(record.block) + record.end - record.start
            if buffered_bytes >= CHUNK_BYTES:
                yield _as_columns(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _as_columns(buffer)


def _read_file_range(path: str, start: int, end: int) -> Iterator[Record]:
    with open_shared(path) as file:
        try:
            yield from read_records_in_range(file, start, end)
        except CorruptArchiveError as exc:
            raise CorruptArchiveError(f"{path}: {exc}") from None


def _as_row(path: str, record: Record) -> dict[str, Any]:
    is_http = record.headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_headers(record.block) if is_http else ({}, record.block)
    )
    return {
        "path": path,
        "offset": record.start,
        "record_type": record.headers["warc-type"],
        "record_id": record.headers["warc-record-id"],
        "target_uri": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _as_columns(rows: list[dict[str, Any]]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _with_originals(
    df: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Add the ``original`` page that each row revisits, if any, and an ``is_original`` flag.

    If an original has duplicate rows, they are materialized with unique ids to break the tie.
    """
    large_df = df.filter(f"length(payload) >= {min_revisit_bytes}")
    groups_df = aggregate(
        aggregate(large_df, ["identity", "page_id", "url"], repeats="count(*)"),
        ["identity"],
        original="max(struct(page_id, url, repeats))",
        least_id="min(page_id)",
    )
    originals = store_sized(
        groups_df.filter("least_id < original.page_id").drop("least_id"), scratch
    )
    flagged_df = join_dimension(df, originals, ["identity"]).selectExpr(
        "*", "original.page_id <=> page_id AND original.url <=> url AS is_original"
    )
    if originals.size and not originals.rows.filter("original.repeats > 1").isEmpty():
        is_tied = F.expr("is_original AND original.repeats > 1")
        row_id = F.monotonically_increasing_id()
        tied_df = scratch.store(flagged_df.filter(is_tied).withColumn("serial", row_id))
        min_row_ids = store_sized(
            aggregate(tied_df, ["identity"], first="min(serial)"), scratch
        )
        resolved_df = join_dimension(tied_df, min_row_ids, ["identity"])
        resolved_df = resolved_df.withColumn("is_original", F.expr("serial = first"))
        flagged_df = flagged_df.filter(~is_tied).union(
            resolved_df.select(flagged_df.columns)
        )
    original_expr = "IF(original.page_id != page_id, original, NULL) AS original"
    return flagged_df.selectExpr(
        "page_id", "url", "payload", original_expr, "is_original"
    )


def _write_archive(
    batches: Batches, folder: str, crawl: str, date: str
) -> Iterator[Columns]:
    chunks = iter_chunks(batches, "payload")
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id, record_count = get_partition_id(), 0
    with create_shared(folder, f"{crawl}-{partition_id:06d}.warc.gz") as file:
        for batch in chain([first_chunk], chunks):
            for index, page in enumerate(batch.to_pylist(), record_count):
                file.write(
                    _build_page_record(page, crawl, date, f"{partition_id}-{index}")
                )
            record_count += len(batch)
    yield {"records": [record_count]}


def _build_page_record(
    page: Mapping[str, Any], crawl: str, date: str, id_suffix: str
) -> bytes:
    """Build the compressed response or revisit record for a page.

    ``id_suffix`` makes the record id unique. Originals omit it so revisits can derive their id.
    """
    payload = page["payload"]
    original = page["original"]
    record_key = (
        page["page_id"] if page["is_original"] else f"{page['page_id']}:{id_suffix}"
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:page:{crawl}:{record_key}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<urn:page:{crawl}:{original['page_id']}>",
            "WARC-Refers-To-Target-URI": quote(
                original["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": date,
        }
    return compress_record(
        warc_headers,
        format_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )
