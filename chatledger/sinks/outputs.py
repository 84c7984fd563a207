"""Job output sinks: warehouse tables, CSV exports and quarantine."""

import dataclasses
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring, substring_index
from pyspark.sql.types import StructType

from chatledger import schemas
from chatledger import vocabulary as words
from chatledger.functions.text import fill_null
from chatledger.runtime import Scratch, together
from chatledger.sinks.catalog import CatalogTable
from chatledger.sinks.tables import (
    CsvTable,
    KeySet,
    Table,
    TranscriptCsvTable,
    new_load_id,
)

UNDATED = "undated"

TableWrite = tuple[Table, DataFrame]


class Records(NamedTuple):
    """Conversation summaries and their numbered transcript lines."""

    summaries: DataFrame
    lines: DataFrame


def start_day(record_key: Column | str) -> Column:
    """Extract the date from a record key, used to partition a summary and all of its lines."""
    start_date = substring(
        substring_index(record_key, "_", -1), 1, len("2024-01-01")
    ).try_cast("date")
    return fill_null(start_date.cast("string"), UNDATED)


def build_record_keys(scratch: Scratch, df: DataFrame) -> KeySet:
    """Build a `KeySet` from the distinct `record_key` values in `df`."""
    return KeySet.of(scratch, df, "record_key", start_day("record_key"))


@dataclasses.dataclass(frozen=True)
class Outputs:
    """The output sinks of a job. Sinks without a configured location are skipped.

    `warehouse`, `exports` and `rejects` are directories; `rejects` defaults to the warehouse. The
    transcript table has no `turn_index` column, so `numbered_lines` adds a copy that includes it.
    `catalog` names a database whose summary and transcript tables also receive the records. Those
    tables are append-only, so replayable loads insert only the conversations not already present.
    """

    spark: SparkSession
    warehouse: str | None = None
    exports: str | None = None
    rejects: str | None = None
    catalog: str | None = None
    numbered_lines: bool = False

    @property
    def summary_table(self) -> Table:
        return self._keyed(Table, self.warehouse, words.SUMMARIES, schemas.SUMMARY)

    @property
    def transcript_table(self) -> Table:
        return self._keyed(Table, self.warehouse, words.TRANSCRIPTS, schemas.TRANSCRIPT)

    @property
    def numbered_table(self) -> Table:
        return self._keyed(
            Table, self.warehouse, "numbered_lines", schemas.NUMBERED_TRANSCRIPT
        )

    @property
    def summary_export(self) -> Table:
        return self._keyed(CsvTable, self.exports, words.SUMMARIES, schemas.SUMMARY_CSV)

    @property
    def transcript_export(self) -> Table:
        table_cls = TranscriptCsvTable
        return self._keyed(
            table_cls, self.exports, words.TRANSCRIPTS, schemas.TRANSCRIPT_CSV
        )

    def table(
        self, name: str, schema: StructType, period: Column, **table_options
    ) -> Table:
        """Return an additional warehouse table."""
        return Table(
            self.spark,
            _join_path(self.warehouse, name),
            schema,
            period,
            **table_options,
        )

    def rejects_table(
        self, name: str, schema: StructType, reason_col: str = "reject_reason"
    ) -> Table:
        """Return a quarantine table partitioned by reject reason."""
        path = _join_path(self.rejects or self.warehouse, name)
        return Table(self.spark, path, schema, col(reason_col))

    def quarantine(self, name: str, rejected_df: DataFrame, load_id: str) -> None:
        """Write rejected rows to quarantine by `reject_reason`, if a location is configured."""
        if self.rejects or self.warehouse:
            self.rejects_table(name, rejected_df.schema).append(rejected_df, load_id)

    def append(self, records: Records, load_id: str, repeatable: bool = True) -> None:
        """Append the records to all sinks. The write is idempotent if `repeatable` is true."""

        def write_to_catalog(table: CatalogTable, df: DataFrame) -> None:
            if not repeatable:
                table.append(df)
                return
            with Scratch(self.spark) as scratch:
                table.insert_missing(scratch, df)

        together(
            self.spark,
            *(
                partial(table.append, df, load_id)
                for table, df in self._to_folders(records)
            ),
            *(
                partial(write_to_catalog, table, df)
                for table, df in self._to_catalog(records)
            ),
        )

    def publish(
        self,
        scratch: Scratch,
        records: Records,
        job_name: str,
        load_id: str,
        repeatable: bool,
    ) -> None:
        """Append the records to the tables and upsert them into the CSV exports."""
        together(
            self.spark,
            lambda: dataclasses.replace(self, exports=None).append(
                records, load_id, repeatable
            ),
            *(
                partial(table.replace, scratch, df, job_name)
                for table, df in self._to_exports(records)
            ),
        )

    def insert_missing(self, scratch: Scratch, records: Records, job_name: str) -> None:
        """Insert each sink's missing conversations, so a rerun completes an interrupted run."""
        file_writes = self._to_folders(records)
        catalog_writes = self._to_catalog(records)
        together(
            self.spark,
            *(
                partial(table.insert_missing, scratch, df, job_name)
                for table, df in file_writes
            ),
            *(
                partial(table.insert_missing, scratch, df)
                for table, df in catalog_writes
            ),
        )

    def complete(
        self,
        scratch: Scratch,
        summaries_df: DataFrame,
        build_lines: Callable[[DataFrame], DataFrame],
        job_name: str,
    ) -> Records:
        """Insert missing conversations like `insert_missing`, building transcripts only as needed.

        `build_lines` receives only the summaries whose lines are missing from at least one sink.
        """
        keys = build_record_keys(scratch, summaries_df)
        line_lookup_df = summaries_df.withColumnRenamed(
            "record_key", "record_lookup_key"
        )

        def find_missing_keys(table: Table | CatalogTable, df: DataFrame) -> DataFrame:
            return scratch.keep(table.missing(keys if isinstance(table, Table) else df))

        def append_missing(
            table: Table | CatalogTable, df: DataFrame, keys_df: DataFrame
        ) -> None:
            df = df.join(keys_df, table.key, "left_semi")
            if isinstance(table, Table):
                table.append(df, new_load_id(job_name))
            else:
                table.append(df)

        lookups = self._to_all(Records(summaries_df, line_lookup_df))
        missing_key_dfs = together(
            self.spark, *(partial(find_missing_keys, *lookup) for lookup in lookups)
        )
        line_key_dfs = [
            df for df in missing_key_dfs if "record_lookup_key" in df.columns
        ]
        keys_to_build_df = reduce(DataFrame.union, line_key_dfs, keys.values.limit(0))
        records = Records(
            summaries_df,
            build_lines(summaries_df.join(keys_to_build_df, "record_key", "left_semi")),
        )
        writes = zip(self._to_all(records), missing_key_dfs, strict=True)
        together(
            self.spark,
            *(partial(append_missing, *write, keys_df) for write, keys_df in writes),
        )
        return records

    def replace(
        self,
        scratch: Scratch,
        records: Records,
        job_name: str,
        keys: KeySet | None = None,
    ) -> None:
        """Upsert the records into all sinks, also deleting the rows of any additional `keys`."""
        if self.catalog:
            raise ValueError("catalog tables can only be appended to")
        keys = keys or build_record_keys(scratch, records.summaries)
        file_writes = self._to_folders(records)
        together(
            self.spark,
            *(
                partial(table.replace, scratch, df, job_name, keys)
                for table, df in file_writes
            ),
        )

    def _keyed(
        self, table_cls: type[Table], root: str | None, name: str, schema: StructType
    ) -> Table:
        key = schema.names[0]
        return table_cls(
            self.spark, _join_path(root, name), schema, start_day(key), key
        )

    def _to_tables(self, records: Records) -> list[TableWrite]:
        if not self.warehouse:
            return []
        writes = [
            (self.summary_table, records.summaries),
            (self.transcript_table, records.lines),
        ]
        return (
            [*writes, (self.numbered_table, records.lines)]
            if self.numbered_lines
            else writes
        )

    def _to_exports(self, records: Records) -> list[TableWrite]:
        if not self.exports:
            return []
        return [
            (self.summary_export, records.summaries),
            (self.transcript_export, records.lines),
        ]

    def _to_folders(self, records: Records) -> list[TableWrite]:
        return self._to_tables(records) + self._to_exports(records)

    def _to_catalog(self, records: Records) -> list[tuple[CatalogTable, DataFrame]]:
        if not self.catalog:
            return []
        table_schemas = {
            words.SUMMARIES: schemas.SUMMARY,
            words.TRANSCRIPTS: schemas.TRANSCRIPT,
        }
        tables = (
            CatalogTable(self.spark, f"{self.catalog}.{name}", schema, schema.names[0])
            for name, schema in table_schemas.items()
        )
        return list(zip(tables, records, strict=True))

    def _to_all(self, records: Records) -> list[tuple[Table | CatalogTable, DataFrame]]:
        return self._to_folders(records) + self._to_catalog(records)


def _join_path(root: str | None, name: str) -> str:
    if not root:
        raise ValueError(f"no location was given for {name}")
    return f"{root}/{name}"
