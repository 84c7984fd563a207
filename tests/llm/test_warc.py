"""Tests for WARC I/O and recovery, using synthetic and deliberately corrupted archives."""

import gzip
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatledger.llm import warc
from chatledger.llm.warc import read_archives, salvage_archives, write_archives
from chatledger.llm.warc_records import build_record, digest, salvage
from tests.llm.corpora import add_conflicting_columns, generate_text


def record(payload: bytes, **extra_headers: str) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-01-01",
    }
    return build_record(headers | extra_headers, payload)


PAYLOADS = [generate_text(seed, 40).encode() for seed in range(5)]


@settings(max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 1),
    st.integers(1, 400),
    st.binary(max_size=30),
)
def test_salvage_recovers_intact_records_and_accounts_for_all_bytes(
    compressed, corrupt_index, relative_offset, num_deleted, inserted_bytes
):
    records = [
        gzip.compress(record(payload)) if compressed else record(payload)
        for payload in PAYLOADS
    ]
    offset = int(relative_offset * (len(records[corrupt_index]) - 1))
    records[corrupt_index] = (
        records[corrupt_index][:offset]
        + inserted_bytes
        + records[corrupt_index][offset + num_deleted :]
    )
    entries = list(salvage(pa.BufferReader(b"".join(records))))
    recovered = [entry.payload for entry in entries if not entry.damage]
    assert recovered in (
        PAYLOADS,
        PAYLOADS[:corrupt_index] + PAYLOADS[corrupt_index + 1 :],
    )
    boundaries = list(accumulate((entry.length for entry in entries), initial=0))
    assert boundaries == [*(entry.offset for entry in entries), len(b"".join(records))]


@pytest.mark.parametrize(
    ("broken", "damage"),
    [
        (b"junk\x1f\x8b\x08 WARC/1.0\r\n\r\n" * 2000, "no_record"),
        (record(b"abc").replace(b"abc", b"abd"), "bad_block_digest"),
        (record(b"abc", **{"WARC-Payload-Digest": digest(b"x")}), "bad_payload_digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 9"), "bad_length"),
        (record(b"abc").replace(b"Length: 3", b"Length: 99999"), "truncated"),
        (record(b"abc")[:25], "bad_header"),
        (gzip.compress(record(b"abc"))[:-8] + bytes(8), "bad_member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_corruption_reason(broken, damage):
    nested_record = record(record(b"inner"))
    gap, valid_entry = salvage(pa.BufferReader(broken + nested_record))
    assert gap[:3] == (0, len(broken), damage)
    assert valid_entry.payload == record(b"inner")


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    large_html = "é" * 9_000_000
    warc_like_html = "a\r\n\r\nWARC/1.1\r\n\x00"
    rows = [
        (1, "u", "same"),
        (3, None, "same"),
        (None, "u", "same"),
        (4, "a b\r\né", warc_like_html),
    ]
    rows += [(5, "u", None), (6, "u", ""), (6, "u", ""), (7, "u", large_html)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(
        add_conflicting_columns(pages_df, "text", "size"), str(tmp_path / "all")
    )
    records = read_archives(spark, str(tmp_path / "all")).collect()

    page_id_by_record_id = {row.record_id: row.page_id for row in records}
    actual = Counter(
        (
            row.page_id,
            row.record_type,
            page_id_by_record_id.get(row.refers_to_record),
            row.payload,
        )
        for row in records
    )
    assert actual == {
        (1, "revisit", 3, b""): 1,
        (None, "revisit", 3, b""): 1,
        (3, "response", None, b"same"): 1,
        (4, "response", None, warc_like_html.encode()): 1,
        (5, "revisit", 6, b""): 1,
        (6, "response", None, b""): 2,
        (7, "response", None, large_html.encode()): 1,
    }
    assert {row.url for row in records} == {"u", "about:blank", "a%20b%0D%0A%C3%A9"}
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("all/*.warc.gz")
    )
    assert decompressed.count(b"WARC-Type: ") == len(rows)

    write_archives(
        pages_df.filter("html = 'same'"), str(tmp_path / "small"), min_revisit_bytes=5
    )
    small_records_df = read_archives(spark, str(tmp_path / "small"))
    assert small_records_df.filter("record_type = 'response'").count() == 3
    write_archives(pages_df.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("whole_file_bytes", [warc.WHOLE_FILE_BYTES, 0])
def test_quarantines_gaps_in_whole_file_and_streaming_reads(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", whole_file_bytes)
    first, second, third = (gzip.compress(record(payload)) for payload in PAYLOADS[:3])
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b%20.warc.gz").write_bytes(first + second[:50] + third)
    records_df, gaps_df = salvage_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert [row.payload for row in records_df.orderBy("offset").collect()] == PAYLOADS[
        :3:2
    ]
    assert [(gap.offset, gap.length) for gap in gaps_df.collect()] == [(len(first), 50)]
