"""First stage of every batch job: parse raw lines once and quarantine invalid ones."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from chatledger import vocabulary as words
from chatledger.functions.text import fill_null
from chatledger.functions.times import instant, utc_day
from chatledger.operators.conversations import ROW_ID, with_row_id
from chatledger.operators.parsing import filter_accepted, parse_entries, filter_rejected
from chatledger.operators.payloads import REJECT_REASONS
from chatledger.rules import Rules
from chatledger.runtime import Scratch
from chatledger.schemas import COUNT, LOG, TEXT, build_schema
from chatledger.sinks.outputs import UNDATED, Outputs
from chatledger.sinks.tables import Table, new_load_id

log = logging.getLogger(__name__)

LINE_LOCATION_SCHEMA = build_schema(file_path=TEXT, line_no=COUNT)
REJECTED_LINE_SCHEMA = build_schema(
    LINE_LOCATION_SCHEMA, reject_reason=TEXT, line_text=TEXT
)
NORMALIZED_LOG_SCHEMA = build_schema(LINE_LOCATION_SCHEMA, LOG)

REJECTED_LINES = "refused_lines"


class RejectedLinesError(ValueError):
    """Raised in strict mode when any line cannot be parsed."""


class IngestResult(NamedTuple):
    """All parsed lines, with the accepted count and the rejected count for each reason."""

    entries: DataFrame
    counts: dict[str, int]

    @property
    def logs(self) -> DataFrame:
        """The accepted lines as flattened log rows."""
        return filter_accepted(self.entries).select(*LOG.names, ROW_ID)


def ingest_lines(
    scratch: Scratch,
    lines: DataFrame,
    outputs: Outputs,
    load_id: str,
    rules: Rules = Rules(),
    strict: bool = False,
) -> IngestResult:
    """Parse raw lines (`file_path`, `line_text`, optional `line_no`) and quarantine rejects.

    With `strict`, rejected lines fail the run after they have been quarantined.
    """
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", lit(None).cast(COUNT))
    reason = col("reject_reason")
    entries, counts = scratch.keep_and_measure(
        parse_entries(with_row_id(lines), "line_text", rules).select(
            *NORMALIZED_LOG_SCHEMA.names,
            ROW_ID,
            reason,
            when(reason.isNotNull(), col("line_text")).alias("line_text"),
        ),
        accepted=count_if(reason.isNull()),
        **{name: count_if(reason == name) for name in REJECT_REASONS},
    )
    log.info("lines read: %s", counts)
    if any(counts[name] for name in REJECT_REASONS):
        outputs.quarantine(
            REJECTED_LINES,
            filter_rejected(entries).select(REJECTED_LINE_SCHEMA.names),
            load_id,
        )
        if strict:
            raise RejectedLinesError(f"some lines cannot be parsed: {counts}")
    return IngestResult(entries, counts)


def normalize(
    scratch: Scratch,
    lines: DataFrame,
    outputs: Outputs,
    rules: Rules = Rules(),
    strict: bool = False,
) -> IngestResult:
    """Flatten raw lines and append them to the warehouse's `normalized_logs` table."""
    load_id = new_load_id("normalize")
    ingested = ingest_lines(scratch, lines, outputs, load_id, rules, strict)
    get_normalized_table(outputs).append(filter_accepted(ingested.entries), load_id)
    return ingested


def get_normalized_table(outputs: Outputs) -> Table:
    """Return the table of flattened log rows, partitioned by UTC event date."""
    day = fill_null(utc_day(instant(col("timestamp"))).cast(TEXT), UNDATED)
    return outputs.table(
        words.NORMALIZED_LOGS, NORMALIZED_LOG_SCHEMA, day, in_time_order=True
    )
