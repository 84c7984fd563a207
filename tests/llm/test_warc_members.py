"""Tests for archives compressed as one gzip member, using synthetic, deliberately corrupted data."""

import gzip

import pyarrow as pa
import pytest

from chatledger.llm import warc_records
from chatledger.llm.warc_records import build_record, salvage
from tests.llm.corpora import generate_text

PAYLOADS = [generate_text(seed, 400).encode() for seed in range(100)]


def build_archive(payload_indices):
    base_headers = {"WARC-Type": "resource", "WARC-Date": "2024-03-01T00:00:00Z"}
    return b"".join(
        build_record(
            base_headers | {"WARC-Record-ID": f"<urn:test:{index}>"}, PAYLOADS[index]
        )
        for index in payload_indices
    )


def read(content):
    entries = list(salvage(pa.BufferReader(content)))
    gaps = [(entry.offset, entry.length) for entry in entries if entry.damage]
    return [entry.payload for entry in entries if not entry.damage], gaps


@pytest.fixture(autouse=True, params=[5_000, 1 << 22])
def restart_bytes(request, monkeypatch):
    monkeypatch.setattr(warc_records, "RESTART_BYTES", request.param)
    monkeypatch.setattr(warc_records, "_BUFFER_BYTES", request.param)


def test_gzip_member_can_exceed_max_record_size(monkeypatch):
    monkeypatch.setattr(warc_records, "MAX_RECORD_BYTES", 10_000)
    assert read(gzip.compress(build_archive(range(100)))) == (PAYLOADS, [])


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_records_before_truncation_once_and_resumes_at_next_member(level):
    member = gzip.compress(build_archive(range(99)), level, mtime=0)
    truncated = member[: len(member) // 2]
    payloads, gaps = read(truncated + gzip.compress(build_archive([99]), mtime=0))
    assert len(payloads) > 35
    assert payloads == [*PAYLOADS[: len(payloads) - 1], PAYLOADS[99]]
    assert gaps == [(0, len(truncated))]


def test_discards_entire_corrupt_member_when_digests_are_missing():
    truncated = gzip.compress(
        build_archive(range(99)).replace(b"WARC-Block-Digest", b"X-Other")
    )[:-9_000]
    assert read(truncated) == ([], [(0, len(truncated))])
