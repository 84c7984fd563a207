"""Schemas of the tables that the jobs read and write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chatledger.functions.times import instant

TEXT = StringType()
COUNT = LongType()
REAL = DoubleType()
FLAG, TIME = BooleanType(), TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge `base_schemas` and `columns`; a repeated name keeps its first position and last type."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LOG_LINE = build_schema(file_path=TEXT, line_no=COUNT, line_text=TEXT)
MESSAGE = build_schema(message_id=COUNT, publish_time=TIME, message_text=TEXT)
EXPORT_FILE = build_schema(file_path=TEXT, file_text=TEXT)

LOG = build_schema(
    session=TEXT,
    message=TEXT,
    intent=TEXT,
    origin=TEXT,
    timestamp=TEXT,
    event=TEXT,
    log_type=TEXT,
    request_id=TEXT,
    sentiment_score=REAL,
    sentiment_magnitude=REAL,
    match_confidence=REAL,
    feedback_score=COUNT,
    ext_shopper_id=TEXT,
    raw_payload=TEXT,
)

# Flattened log records from a feed that assigns sequence numbers in arrival order.
PARSED_LOG = build_schema(build_schema(seq=COUNT), LOG)

SUMMARY = build_schema(
    record_key=TEXT,
    timestamp=TIME,
    session_id=TEXT,
    num_fallback_triggered=COUNT,
    escalated=FLAG,
    origin=TEXT,
    conversation_depth=COUNT,
    csat=COUNT,
    sentiment_score=REAL,
    ext_shopper_id=TEXT,
)

TRANSCRIPT = build_schema(
    record_lookup_key=TEXT,
    timestamp=TIME,
    customer=TEXT,
    agent=TEXT,
    intent=TEXT,
    event=TEXT,
    sentiment_score=REAL,
    sentiment_magnitude=REAL,
    fallback_trigger=FLAG,
    match_confidence=REAL,
)

NUMBERED_TRANSCRIPT = build_schema(
    build_schema(record_lookup_key=TEXT, turn_index=COUNT), TRANSCRIPT
)

# CSV files store the raw timestamp string, so malformed values are preserved.
SUMMARY_CSV = build_schema(SUMMARY, timestamp=TEXT)
TRANSCRIPT_CSV = build_schema(TRANSCRIPT, timestamp=TEXT)
NUMBERED_TRANSCRIPT_CSV = build_schema(NUMBERED_TRANSCRIPT, timestamp=TEXT)


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_columns: str
) -> DataFrame:
    """Select and cast columns to match `schema`, followed by `extra_columns`.

    String columns are parsed when the target type is a timestamp.
    """
    source_schema = df.schema

    def cast_field(field: StructField) -> Column | str:
        source_type = source_schema[field.name].dataType
        if source_type == field.dataType:
            return field.name
        if (source_type, field.dataType) == (TEXT, TIME):
            return instant(col(field.name)).alias(field.name)
        return col(field.name).cast(field.dataType)

    return df.select(*map(cast_field, schema), *extra_columns)
