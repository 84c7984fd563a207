"""Read tables from a directory of `<name>.parquet` snapshots or a warehouse written by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from chatledger import schemas
from chatledger import vocabulary as words
from chatledger.runtime import exists

TABLES = {
    "log_lines": schemas.LOG_LINE,
    "log_messages": schemas.MESSAGE,
    "parsed_logs": schemas.PARSED_LOG,
    words.SUMMARIES: schemas.SUMMARY,
    words.TRANSCRIPTS: schemas.TRANSCRIPT,
    "export_files": schemas.EXPORT_FILE,
}

# Warehouse tables to fall back to when `<name>.parquet` does not exist.
_WAREHOUSE_TABLES = {
    "parsed_logs": (words.NORMALIZED_LOGS, schemas.LOG),
    words.SUMMARIES: (words.SUMMARIES, schemas.SUMMARY),
    words.TRANSCRIPTS: (words.TRANSCRIPTS, schemas.TRANSCRIPT),
}


def load(spark: SparkSession, dataset_dir: str, table_name: str) -> DataFrame:
    """Read a table from `dataset_dir` using its declared schema."""
    relative_path = f"{table_name}.parquet"
    schema = TABLES[table_name]
    if table_name in _WAREHOUSE_TABLES and not exists(
        spark, f"{dataset_dir}/{relative_path}"
    ):
        relative_path, schema = _WAREHOUSE_TABLES[table_name]
    return (
        spark.read.schema(schema)
        .parquet(f"{dataset_dir}/{relative_path}")
        .select(schema.names)
    )


def ensure_parallelism(df: DataFrame, *range_cols: str) -> DataFrame:
    """Repartition `df` across all cores if it has too few partitions.

    Uses range partitioning when `range_cols` are given.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return (
        df.repartitionByRange(parallelism, *range_cols)
        if range_cols
        else df.repartition(parallelism)
    )
