"""Second batch stage: build summaries and transcripts from materialized log rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from chatledger.operators import conversations
from chatledger.rules import Rules
from chatledger.runtime import Scratch, together
from chatledger.schemas import LOG, TEXT, build_schema
from chatledger.sinks.outputs import Outputs, Records

log = logging.getLogger(__name__)

DROPPED_ROW_SCHEMA = build_schema(LOG, reject_reason=TEXT)
DROPPED_ROWS = "dropped_rows"


@dataclass(frozen=True)
class RecordBuilder:
    """Builds records in `scratch`, quarantining failed conversations under the `load` ID."""

    scratch: Scratch
    outputs: Outputs
    load: str
    rules: Rules = Rules()

    def build(
        self,
        logs: DataFrame,
        keys: Sequence[str] = conversations.SESSION_KEYS,
        **extra_aggs: Column,
    ) -> Records:
        """Build records for all conversations in `logs`, adding `extra_aggs` to the summaries."""
        summaries, lines, _ = together(
            self.scratch.spark,
            lambda: self.summaries(logs, keys, **extra_aggs),
            lambda: self.lines(logs, keys),
            lambda: self.quarantine_failed(logs, keys),
        )
        return Records(summaries, lines)

    def summaries(
        self, logs: DataFrame, keys: Sequence[str], **extra_aggs: Column
    ) -> DataFrame:
        """Build and materialize only the summaries."""
        return conversations.summarize(
            self.scratch, logs, keys, self.rules, **extra_aggs
        )

    def lines(self, logs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Build and materialize only the transcript lines."""
        return self.scratch.keep(conversations.transcribe(logs, keys, self.rules))

    def quarantine_failed(self, logs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the conversations that cannot be built, after quarantining their rows."""
        failed, metrics = self.scratch.keep_and_measure(
            conversations.find_failed_conversations(logs, keys),
            conversations=count("*"),
        )
        if metrics["conversations"]:
            log.warning(
                "conversations that cannot be built: %d", metrics["conversations"]
            )
            rows = conversations.get_failed_rows(logs, failed, keys)
            columns = [
                name
                for name in ("seq", *DROPPED_ROW_SCHEMA.names)
                if name in rows.columns
            ]
            self.outputs.quarantine(DROPPED_ROWS, rows.select(columns), self.load)
        return failed


def apply_sentiment_pruning(logs: DataFrame, rules: Rules) -> DataFrame:
    """Set magnitude to a literal zero if not parsed, so the optimizer prunes sentiment logic."""
    return (
        logs
        if rules.read_magnitude
        else logs.withColumn("sentiment_magnitude", lit(0.0))
    )
