"""Assertion helpers for job outputs."""

from chatledger.sinks.outputs import Outputs
from tests.compare import assert_same_rows
from tests.made_up import log_timestamp


def assert_published(
    outputs: Outputs, expected_line_counts: dict[tuple[str, float], int]
) -> None:
    """Assert each output has one summary and the expected line count per (session, start time)."""
    counts_by_key = {
        f"{session}_{log_timestamp(start)}": count
        for (session, start), count in expected_line_counts.items()
    }
    sink_pairs = []
    if outputs.warehouse:
        sink_pairs.append((outputs.summary_table, outputs.transcript_table))
    if outputs.exports:
        sink_pairs.append((outputs.summary_export, outputs.transcript_export))
    for summary_sink, transcript_sink in sink_pairs:
        assert_same_rows(
            summary_sink.read().select("record_key"), [(key,) for key in counts_by_key]
        )
        assert_same_rows(
            transcript_sink.read().groupBy("record_lookup_key").count(),
            counts_by_key.items(),
        )
