"""Test WARC round trips and arbitrary split boundaries. Archives and corruption are synthetic."""

import gzip
import hashlib
import random
from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from batchwright.llm import queries
from batchwright.llm.warc import (
    CorruptArchiveError,
    read_archives,
    read_records_in_range,
    write_archives,
)
from batchwright.llm.warc_records import GZIP_MAGIC, compress_record
from tests.llm.made_up import EDGE_CASE_TEXTS, table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block, level=6):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-01-01",
    }
    return gzip.compress(gzip.decompress(compress_record(headers, block)), level)


def read_blocks_in_splits(archive, split_bytes):
    file = pa.BufferReader(archive)
    starts = range(0, len(archive), split_bytes)
    return [
        r.block
        for start in starts
        for r in read_records_in_range(file, start, start + split_bytes)
    ]


def test_round_trip_preserves_pages_at_any_split_size(spark, tmp_path, as_if_large):
    duplicate_html = "<p>shared</p>" * 100
    rows = [
        (i, f"http://example.org/{i}", html) for i, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, "http://example.org/a b\r\nWARC-Type: é", "\r\n\r\nWARC/1.1\r\n\r\n\r\n")
    ]
    rows += [(i, f"http://c.org/{i}", duplicate_html) for i in (30, 31, 32, 32)]
    rows += [(None, None, "nameless")] * 2
    output_dir = str(tmp_path / "new folder")
    assert write_archives(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)), output_dir
    ) == len(rows)

    for split_bytes in (700, 1 << 20):
        records = read_archives(spark, output_dir, split_bytes=split_bytes).collect()
        payloads = [
            row.payload.decode() for row in records if row.record_type == "response"
        ]
        assert Counter(payloads) == Counter(
            html or "" for i, _, html in rows if i not in (30, 31)
        )
        revisits = [row for row in records if row.record_type == "revisit"]
        records_by_id = {
            row.record_id: (row.target_uri, row.payload.decode()) for row in records
        }
        assert len(records_by_id) == len(rows)
        resolved_revisits = [
            (row.payload, records_by_id[row.headers["warc-refers-to"]])
            for row in revisits
        ]
        assert resolved_revisits == [(b"", ("http://c.org/32", duplicate_html))] * 2
        escaped_uris = {
            "about:blank",
            "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9",
        }
        assert escaped_uris < {row.target_uri for row in records}

    decompressed = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"WARC-Record-ID: ") == len(rows)


def test_query_resolves_revisits_with_small_splits(
    spark, tmp_path, corpus, monkeypatch
):
    corpus_html = pq.read_table(f"{corpus}/pages.parquet")["html"].to_pylist()
    texts = [*corpus_html, *corpus_html[:30], *["é" * 500, "é" * 499 + "e", None] * 3]
    pages = pa.table({"page_id": range(len(texts)), "html": texts})
    pq.write_table(pages, tmp_path / "pages.parquet")
    payloads = [(text or "").encode() for text in texts]
    last_page_ids = {
        payload: i for i, payload in enumerate(payloads) if len(payload) >= 1000
    }
    expected = [
        (i, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if last_page_ids.get(payload, i) == i
            else ("revisit", last_page_ids[payload])
        )
        for i, payload in enumerate(payloads)
    ]
    monkeypatch.setattr(
        queries, "read_archives", partial(read_archives, split_bytes=3000)
    )
    assert (
        sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect()))
        == expected
    )


def test_splits_can_start_at_any_byte_offset():
    blocks = [b"", b"first", GZIP_MAGIC * 9, b"last"]
    archive = b"".join(make_gzip_member(block, level=0) for block in blocks)
    for split_bytes in (1, 2, 3, 50, len(make_gzip_member(b"", level=0))):
        assert read_blocks_in_splits(archive, split_bytes) == blocks


def test_archive_nested_in_payload_is_not_parsed_as_records():
    rng = random.Random(0)
    nested_members = [make_gzip_member(rng.randbytes(4000)) for _ in range(60)]
    blocks = [
        b"before",
        b"".join(nested_members),
        nested_members[0],
        gzip.compress(b"no record"),
        b"after",
    ]
    archive = b"".join(make_gzip_member(block, level=0) for block in blocks)
    assert nested_members[0] in archive
    assert read_blocks_in_splits(archive, 5000) == blocks


@pytest.mark.parametrize("split_bytes", [1000, 50_000, 10**7])
@pytest.mark.parametrize(
    "lost", [slice(0, 1), slice(200_000, 200_001), slice(-5, None)]
)
def test_corrupt_archive_raises_at_any_split_size(split_bytes, lost):
    rng = random.Random(0)
    archive = bytearray().join(make_gzip_member(rng.randbytes(9000)) for _ in range(40))
    del archive[lost]
    with pytest.raises(CorruptArchiveError):
        read_blocks_in_splits(bytes(archive), split_bytes)


def test_empty_tables_and_files(spark, tmp_path):
    assert write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "none")) == 0
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
    (tmp_path / "none" / "empty.warc.gz").touch()
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
