"""CSV options and helpers that preserve row order and exact text content."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    initcap,
    input_file_name,
    monotonically_increasing_id,
    regexp_replace,
)
from pyspark.sql.types import StructType

from chatledger.functions.text import fill_null
from chatledger.operators.timeline import Timeline, row_position
from chatledger.schemas import FLAG

# UTF-8 with a header and quotes escaped by doubling. By default Spark would trim whitespace,
# escape with backslashes and normalize embedded line breaks on read.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def format_csv_columns(schema: StructType) -> list[Column]:
    """Return the columns of `schema` for CSV output, formatting booleans as `True` and `False`."""
    return [
        (
            initcap(col(field.name).cast("string")).alias(field.name)
            if field.dataType == FLAG
            else col(field.name)
        )
        for field in schema
    ]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written with `DIALECT`, treating empty fields as null."""
    return spark.read.schema(schema).options(**DIALECT).csv(path)


def with_turn_index(scan_df: DataFrame) -> DataFrame:
    """Add `turn_index` to a transcript file scan, numbering each key's rows in file order."""
    # Zero-pad part numbers for sorting: they exceed five digits beyond 100,000 write tasks.
    file_sort_key = regexp_replace(input_file_name(), r"/part-(\d{5})-", "/part-0$1-")
    keyed_df = scan_df.withColumns(
        {
            "_key": fill_null(col("record_lookup_key"), ""),
            "_file": file_sort_key,
            "_row": monotonically_increasing_id(),
        }
    )
    indexed_df = Timeline(["_key"], col("_file"), ["_row"]).annotate(
        keyed_df, turn_index=row_position()
    )
    return indexed_df.drop("_key", "_file", "_row")
