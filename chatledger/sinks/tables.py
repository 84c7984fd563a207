"""Tables stored as partitioned directories: `<path>/period=<day or hour>/load=<id>/part-*`.

`period` enables partition pruning for merges and upserts. `load` identifies the write that added
the rows. Writing the same load again overwrites it, which makes micro-batch replays idempotent
and lets a stream and a backfill append to the same table concurrently.

An upsert stages the new contents of the affected partitions in `_rewrites` and writes a commit
marker before overwriting them. If it is interrupted before the commit, the table is unchanged;
if after, the next upsert completes the rewrite.
"""

import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, floor, lit, substring_index
from pyspark.sql.types import StructType

from chatledger.functions.times import utc_day
from chatledger.runtime import (
    Scratch,
    list_dir,
    exists,
    read_text_file,
    rename,
    together,
    write_text_atomic,
)
from chatledger.schemas import TEXT, TIME, conform_to_schema, build_schema
from chatledger.sinks import csv_files

PERIOD, LOAD = "period", "load"

# Conversations with more lines than this may be split across CSV files.
LINES_KEPT_TOGETHER = 100_000
MAX_CSV_TASKS = 60_000

_SAFE_NAME_PATTERN = "[A-Za-z0-9_.+-]+"
_REWRITES = "_rewrites"
_NEW_ROWS = "rows"
_COMMITTED = "committed"
_FINISHED = "finished"


def new_load_id(job_name: str) -> str:
    """Generate a unique load ID from the job name, the current time and a random suffix."""
    return f"{job_name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def named_load_id(job_name: str, name: str) -> str:
    """Build a deterministic load ID from a user-supplied run name."""
    if not re.fullmatch(_SAFE_NAME_PATTERN, name):
        raise ValueError(
            f"a run's name may hold only letters, digits and '_.+-': {name!r}"
        )
    return f"{job_name}-{name}"


def load_job_name() -> Column:
    """Extract from the load ID the name of the job that first wrote a row's conversation."""
    return substring_index(LOAD, "-", 1)


class KeySet(NamedTuple):
    """A single column of distinct keys, with the periods and (if known) loads containing them.

    The keys are materialized so Spark has size statistics: it broadcasts a small set, and
    otherwise splits shuffle partitions skewed by a hot key.
    """

    values: DataFrame
    periods: list[str]
    loads: list[str] | None = None

    @classmethod
    def of(cls, scratch: Scratch, rows: DataFrame, key: str, period: Column) -> Self:
        """Materialize the distinct keys in `rows` and collect their periods."""
        distinct_df = rows.select(key, period.alias(PERIOD)).distinct()
        keys_df, metrics = scratch.keep_and_measure(
            distinct_df, periods=collect_set(PERIOD)
        )
        return cls(keys_df.select(key), metrics["periods"])


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table partitioned by period and load.

    `period` is computed per row and must be the same for all rows with the same `key`. Unless
    `in_time_order` is set, writes are rebalanced to coalesce small periods and split large ones.
    """

    spark: SparkSession
    path: str
    schema: StructType
    period: Column
    key: str | None = None
    in_time_order: bool = False

    file_format: ClassVar[str] = "parquet"
    file_options: ClassVar[dict[str, str]] = {}

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return exists(self.spark, self.path)

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the table with its partition columns, optionally limited to `periods`."""
        return self._rows(self._scan(periods))

    def append(self, rows: DataFrame, load: str) -> None:
        """Write `rows` under the given load ID, leaving other loads unchanged."""
        self._write(self._placed(rows).withColumn(LOAD, lit(load)))

    def missing(self, keys: KeySet) -> DataFrame:
        """Return the `keys` that are not in the table."""
        existing_keys_df = self._scan(keys.periods).select(self.key).distinct()
        return keys.values.toDF(self.key).join(existing_keys_df, self.key, "left_anti")

    def insert_missing(self, scratch: Scratch, rows: DataFrame, job_name: str) -> None:
        """Insert the rows whose key is not already in the table."""
        missing_keys_df = scratch.keep(
            self.missing(KeySet.of(scratch, rows, self.key, self.period))
        )
        self.append(
            rows.join(missing_keys_df, self.key, "left_semi"), new_load_id(job_name)
        )

    def replace(
        self,
        scratch: Scratch,
        rows: DataFrame,
        job_name: str,
        keys: KeySet | None = None,
    ) -> None:
        """Upsert `rows`, replacing all existing rows for their keys or for the superset `keys`.

        Only partitions containing those keys are rewritten, and each key stays in its partition.
        """
        affected_partitions = []
        if self.exists():
            self.recover()
            keys = keys or KeySet.of(scratch, rows, self.key, self.period)
            existing_df = self._scan(keys.periods)
            if keys.loads is not None:
                existing_df = existing_df.filter(col(LOAD).isin(keys.loads))
            key_loads_df, affected_partitions = self._homes(scratch, existing_df, keys)
        if not affected_partitions:
            self.append(rows, new_load_id(job_name))
            return

        existing_df = existing_df.filter(_partition_path().isin(affected_partitions))
        incoming_df = (
            self._placed(rows)
            .join(key_loads_df, self.key, "left")
            .fillna({LOAD: new_load_id(job_name)})
        )
        unchanged_df = self._by_keys(self._rows(existing_df), keys, "left_anti")
        self._rewrite(unchanged_df.unionByName(incoming_df), affected_partitions)

    def refile(self, scratch: Scratch, rows: DataFrame, load: str) -> None:
        """Upsert `rows` whose period may have changed, moving them to `load` in their new period.

        A frequently updated key moves out of its old partition once, so later updates do not
        rewrite that partition.
        """
        self.recover()
        existing_df = self._scan(None)
        keys = KeySet.of(scratch, rows, self.key, self.period)
        _, source_partitions = self._homes(scratch, existing_df, keys)
        is_target_partition = col(PERIOD).isin(keys.periods) & (col(LOAD) == load)
        existing_df = existing_df.filter(
            _partition_path().isin(source_partitions) | is_target_partition
        )
        unchanged_df = self._by_keys(self._rows(existing_df), keys, "left_anti")
        self._rewrite(
            unchanged_df.unionByName(self._placed(rows).withColumn(LOAD, lit(load))),
            source_partitions,
        )

    def recover(self) -> None:
        """Finish any upsert interrupted after its commit. Call before reading rows to update."""
        for staging_dir in list_dir(self.spark, f"{self.path}/{_REWRITES}", "*"):
            if exists(self.spark, f"{staging_dir}/{_COMMITTED}"):
                self._swap(staging_dir)

    def _rewrite(self, rows: DataFrame, partitions: list[str]) -> None:
        """Overwrite the partitions present in `rows` and truncate the rest of `partitions`."""
        staging = Scratch(self.spark, f"{self.path}/{_REWRITES}")
        rows.write.parquet(staging.path(_NEW_ROWS))
        write_text_atomic(self.spark, staging.path(_COMMITTED), "\n".join(partitions))
        self._swap(staging.path(""))
        staging.remove()

    def _swap(self, staging_dir: str) -> None:
        staged_df = self.spark.read.parquet(f"{staging_dir}/{_NEW_ROWS}")
        written_partitions, _ = together(
            self.spark,
            staged_df.select(_partition_path()).distinct().collect,
            lambda: self._write(staged_df),
        )
        # Dynamic partition overwrite skips partitions with no new rows, so truncate them explicitly.
        stale_partitions = set(
            read_text_file(self.spark, f"{staging_dir}/{_COMMITTED}").split()
        )
        stale_partitions -= {partition for (partition,) in written_partitions}
        together(
            self.spark,
            *(partial(self._empty, partition) for partition in stale_partitions),
        )
        rename(self.spark, f"{staging_dir}/{_COMMITTED}", f"{staging_dir}/{_FINISHED}")

    def _empty(self, partition: str) -> None:
        self._writer(_empty_dataframe(self.spark, self.schema)).save(
            f"{self.path}/{_validate_partition(partition)}"
        )

    def _homes(
        self, scratch: Scratch, existing_df: DataFrame, keys: KeySet
    ) -> tuple[DataFrame, list[str]]:
        """Return the minimum load ID per matching key, and all partitions containing those keys."""
        locations_df = self._by_keys(
            existing_df.select(self.key, PERIOD, LOAD).distinct(), keys, "left_semi"
        )
        is_min_load = col(LOAD) == F.min(LOAD).over(Window.partitionBy(self.key))
        locations_df, metrics = scratch.keep_and_measure(
            locations_df.withColumn("is_home", is_min_load),
            partitions=collect_set(_partition_path()),
        )
        return locations_df.filter("is_home").select(self.key, LOAD), [
            *map(_validate_partition, metrics["partitions"])
        ]

    def _by_keys(self, rows: DataFrame, keys: KeySet, how: str) -> DataFrame:
        return rows.join(
            keys.values.toDF("_key"), col(self.key).eqNullSafe(col("_key")), how
        )

    def _scan(self, periods: Collection[str] | None) -> DataFrame:
        schema = build_schema(self.schema, period=TEXT, load=TEXT)
        period_glob = "*" if periods is None else "{" + ",".join(periods) + "}"
        partition_dirs = list_dir(self.spark, self.path, f"{PERIOD}={period_glob}")
        if not partition_dirs:
            return _empty_dataframe(self.spark, schema)
        reader = self.spark.read.options(**self.file_options, basePath=self.path)
        return reader.load(partition_dirs, self.file_format, schema)

    def _rows(self, scan_df: DataFrame) -> DataFrame:
        return scan_df

    def _placed(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            rows.withColumn(PERIOD, self.period), self.schema, PERIOD
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if self.in_time_order:
            return rows
        # Salt by day to avoid skew: all rows of a long-running conversation share one period.
        timestamp_cols = [field.name for field in self.schema if field.dataType == TIME]
        salted_df = rows.withColumn(
            "_day", utc_day(col(timestamp_cols[0])) if timestamp_cols else lit(0)
        )
        return salted_df.hint("rebalance", PERIOD, "_day").drop("_day")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.write.format(self.file_format)
            .options(**self.file_options)
            .mode("overwrite")
        )

    def _write(self, rows: DataFrame) -> None:
        writer = self._writer(self._arranged(rows)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(PERIOD, LOAD).save(self.path)


class CsvTable(Table):
    """A CSV table with the same partition layout as `Table`, sorted by key within each file."""

    file_format = "csv"
    file_options = csv_files.DIALECT

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return self._printed(rows.hint("rebalance", PERIOD), self.key)

    def _printed(self, rows: DataFrame, *order: str) -> DataFrame:
        sorted_df = rows.sortWithinPartitions(PERIOD, LOAD, *order)
        return sorted_df.select(
            *csv_files.format_csv_columns(self.schema), PERIOD, LOAD
        )


class TranscriptCsvTable(CsvTable):
    """A CSV table that stores `turn_index` implicitly as row order."""

    def _rows(self, scan_df: DataFrame) -> DataFrame:
        return csv_files.with_turn_index(scan_df)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            rows.withColumn(PERIOD, self.period), self.schema, PERIOD, "turn_index"
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        # Size partitions by row count, since busy sessions are repetitive and compress to few bytes.
        num_partitions = min(
            rows.count() // (2 * LINES_KEPT_TOGETHER) + 1, MAX_CSV_TASKS
        )
        chunk_index = floor((col("turn_index") - 1) / LINES_KEPT_TOGETHER)
        repartitioned_df = rows.repartitionByRange(
            num_partitions, PERIOD, self.key, chunk_index
        )
        return self._printed(repartitioned_df, self.key, "turn_index")


def _partition_path() -> Column:
    return concat(lit(f"{PERIOD}="), PERIOD, lit(f"/{LOAD}="), LOAD)


def _validate_partition(partition: str) -> str:
    if not re.fullmatch(
        f"{PERIOD}={_SAFE_NAME_PATTERN}/{LOAD}={_SAFE_NAME_PATTERN}", partition
    ):
        raise ValueError(f"will not rewrite the oddly named partition {partition!r}")
    return partition


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols)
