"""Incrementally update the batch job's outputs as log files arrive.

Each run is one micro-batch of a file stream. The checkpoint tracks each run's input files and
replays the same files after an interruption. Parsed rows are stored by run, so no file is parsed
twice and a retry overwrites its own rows. Within a run, rows are bucketed by session hash, so a
long-lived session does not force every run to scan the history of all other sessions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from chatledger.functions.turns import record_key
from chatledger.jobs.building import RecordBuilder, apply_sentiment_pruning
from chatledger.jobs.intake import ingest_lines
from chatledger.operators.conversations import first_timestamp, with_row_id
from chatledger.rules import Rules
from chatledger.runtime import Scratch, together
from chatledger.schemas import COUNT, LOG, TEXT, build_schema
from chatledger.sinks.outputs import Outputs, build_record_keys
from chatledger.sinks.tables import Table
from chatledger.sources.archive import stream_log_files

JOB = "incremental"
# Must not change for an existing state directory.
SESSION_BUCKETS = 32


@dataclass(frozen=True)
class IncrementalJob:
    """Processes log files under `log_root` into `outputs`, tracking progress in `state`."""

    log_root: str
    state: str
    outputs: Outputs
    rules: Rules = Rules()

    @property
    def rows(self) -> Table:
        """All accepted rows so far, tagged with the `run` that ingested them."""
        return Table(
            self.outputs.spark,
            f"{self.state}/rows",
            build_schema(LOG, run=COUNT),
            _storage_partition(),
        )

    @property
    def sessions(self) -> Table:
        """Sessions affected by each `run`, with their first `timestamp` in that run."""
        return self._by_run("sessions", build_schema(session=TEXT, timestamp=TEXT))

    @property
    def files(self) -> Table:
        """Files processed by each `run`, with their line counts."""
        return self._by_run("files", build_schema(file_path=TEXT, line_count=COUNT))

    def run(self) -> list[int]:
        """Process files that have arrived since the last run; a no-op if there are none.

        Returns the completed run numbers: usually one, or two if an interrupted run was replayed.
        """
        completed_runs = []

        def process_batch(lines: DataFrame, batch_id: int) -> None:
            self._take(lines, batch_id + 1)
            completed_runs.append(batch_id + 1)

        (
            stream_log_files(self.outputs.spark, self.log_root)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.state}/checkpoint")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
        return completed_runs

    def _take(self, lines: DataFrame, run_id: int) -> None:
        spark = self.outputs.spark
        load_id = f"{JOB}-{run_id}"

        def append_state(table: Table, rows: DataFrame) -> None:
            table.append(rows.withColumn("run", lit(run_id)), load_id)

        with Scratch(spark) as scratch:
            ingested = ingest_lines(scratch, lines, self.outputs, load_id, self.rules)
            new_rows = ingested.logs
            files = ingested.entries.groupBy("file_path").agg(
                count("*").alias("line_count")
            )
            affected_sessions = new_rows.groupBy("session").agg(
                first_timestamp(self.rules).alias("timestamp")
            )
            builder = RecordBuilder(scratch, self.outputs, load_id, self.rules)
            together(
                spark,
                lambda: self._rebuild(builder, new_rows, affected_sessions, run_id),
                lambda: append_state(self.rows, new_rows),
                lambda: append_state(self.sessions, affected_sessions),
                lambda: append_state(self.files, files),
            )

    def _rebuild(
        self,
        builder: RecordBuilder,
        new_rows: DataFrame,
        affected_sessions: DataFrame,
        run_id: int,
    ) -> None:
        """Upsert the affected sessions, reading only their buckets from previous runs."""
        prior_sessions = self.sessions.read(
            [str(prior_run) for prior_run in range(1, run_id)]
        )
        continued_sessions, metrics = builder.scratch.keep_and_measure(
            prior_sessions.join(affected_sessions, "session", "left_semi"),
            shelves=collect_set(_storage_partition()),
        )
        rows = new_rows
        if metrics["shelves"]:
            prior_rows = self.rows.read(metrics["shelves"]).join(
                continued_sessions, "session", "left_semi"
            )
            rows = new_rows.union(
                builder.scratch.keep(with_row_id(prior_rows).select(new_rows.columns))
            )
        # New rows can change a conversation's start time, and thus its key, or make it invalid.
        old_keys = continued_sessions.groupBy("session").agg(
            record_key(first_timestamp(self.rules)).alias("record_key")
        )
        records = builder.build(apply_sentiment_pruning(rows, self.rules))
        keys_to_replace = records.summaries.select("record_key").union(
            old_keys.select("record_key")
        )
        self.outputs.replace(
            builder.scratch,
            records,
            JOB,
            build_record_keys(builder.scratch, keys_to_replace),
        )

    def _by_run(self, name: str, schema: StructType) -> Table:
        path = f"{self.state}/{name}"
        table_schema = build_schema(schema, run=COUNT)
        return Table(
            self.outputs.spark,
            path,
            table_schema,
            col("run").cast(TEXT),
            in_time_order=True,
        )


def _storage_partition() -> Column:
    """Build the partition value from the run number and the session's hash bucket."""
    return concat_ws("-", "run", pmod(xxhash64("session"), lit(SESSION_BUCKETS)))
