"""Sink for Spark catalog tables, through which connectors expose external warehouses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from chatledger.runtime import Scratch
from chatledger.schemas import TIME, conform_to_schema, build_schema


@dataclass(frozen=True)
class CatalogTable:
    """An append-only table with exactly the columns in `schema`, created if it does not exist."""

    spark: SparkSession
    name: str
    schema: StructType
    key: str

    def append(self, df: DataFrame) -> None:
        """Append `df` without checking for existing keys."""
        df = conform_to_schema(df, self.schema)
        if self.spark.catalog.tableExists(self.name):
            df.select(self.spark.table(self.name).columns).write.insertInto(self.name)
        else:
            df.write.saveAsTable(self.name)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys in `df` that are not in the table.

        Keys include the conversation start time, so the lookup is limited to the time range of
        `df`, plus rows with a null timestamp.
        """
        keys_df = df.select(self.key).distinct()
        timestamp = col("timestamp")
        if not self.spark.catalog.tableExists(self.name):
            return keys_df
        timestamps_df = conform_to_schema(df, build_schema(timestamp=TIME))
        bounds = timestamps_df.agg(
            unix_micros(F.min(timestamp)), unix_micros(F.max(timestamp))
        ).head()
        min_ts, max_ts = (
            timestamp_micros(lit(bound).cast("bigint")) for bound in bounds
        )
        existing_df = self.spark.table(self.name).filter(
            timestamp.between(min_ts, max_ts) | timestamp.isNull()
        )
        return keys_df.join(
            existing_df.select(self.key).distinct(), self.key, "left_anti"
        )

    def insert_missing(self, scratch: Scratch, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table."""
        if self.spark.catalog.tableExists(self.name):
            df = df.join(scratch.keep(self.missing(df)), self.key, "left_semi")
        self.append(df)
