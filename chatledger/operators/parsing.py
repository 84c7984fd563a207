"""Parse raw log entries into flat, typed rows. Stateless, so batch and streaming jobs share it."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    size,
    try_parse_json,
    when,
    xxhash64,
)

from chatledger import vocabulary as words
from chatledger.functions.text import substring_from_marker, fill_null
from chatledger.operators import payloads
from chatledger.operators.columns import with_columns_no_inline
from chatledger.rules import Rules

# A variant field is null only if its key is absent, distinguishing a missing key from a JSON null.
ENTRY_SCHEMA = """
    insertId: string,
    timestamp: variant,
    trace: variant,
    labels: struct<type: variant, request_id: variant>,
    textPayload: string
"""

# Default values for payload fields that a log type does not populate.
DEFAULTS = {
    "message": "",
    "intent": "",
    "origin": words.SITE_ORIGIN,
    "event": "",
    "sentiment_score": 0.0,
    "sentiment_magnitude": 0.0,
    "match_confidence": 0.0,
    "feedback_score": 0,
    "ext_shopper_id": words.UNKNOWN_SHOPPER,
}


def parse_entries(df: DataFrame, text_col: str, rules: Rules = Rules()) -> DataFrame:
    """Parse the log entry in `text_col` without dropping any rows.

    Adds the fourteen log fields and three more: `insert_id`, `readable` (the payload could be
    decoded) and `reject_reason` (null for an accepted entry).
    """
    decoded = _with_json_objects(
        parse_envelopes(df, text_col),
        _user=(_payload_for_type(words.USER_REQUEST), payloads.USER_REQUEST_SCHEMA),
        _call=(
            _payload_for_type(words.WEBHOOK_REQUEST),
            payloads.WEBHOOK_REQUEST_SCHEMA,
        ),
        _reply=(
            _payload_for_type(words.WEBHOOK_RESPONSE),
            payloads.WEBHOOK_RESPONSE_SCHEMA,
        ),
    ).withColumn(
        "_intent",
        payloads.extract_agent_intent(_payload_for_type(words.AGENT_RESPONSE)),
    )
    decoded = _with_json_objects(
        decoded, _query=(col("_user.query_input"), payloads.QUERY_INPUT_SCHEMA)
    )
    parsed = decoded.withColumns(_payload_fields(rules))
    return parsed.drop("_user", "_call", "_reply", "_intent", "_query")


def parse_envelopes(df: DataFrame, text_col: str) -> DataFrame:
    """Add the fields common to all entries, and a `reject_reason` if any cannot be extracted."""
    decoded = _with_json_objects(df, _entry=(col(text_col), ENTRY_SCHEMA))
    return decoded.withColumns(_envelope_fields()).drop("_entry")


def filter_accepted(entries: DataFrame) -> DataFrame:
    """Return the parsed entries that passed validation."""
    return entries.filter(col("reject_reason").isNull())


def filter_rejected(entries: DataFrame) -> DataFrame:
    """Return the parsed entries that failed validation."""
    return entries.filter(col("reject_reason").isNotNull())


def _with_json_objects(
    df: DataFrame, **texts_and_schemas: tuple[Column, str]
) -> DataFrame:
    """Add a struct per (text, schema) that is null unless the text is one strict JSON object.

    Spark's parsers ignore trailing content after the first object. Wrapping the text as the first
    of two array elements forces a full parse. The second element is a checksum of the text, so
    input that closes the array early cannot forge it.
    """
    pairs, objects = {}, {}
    for name, (text, schema) in texts_and_schemas.items():
        pair, checksum = f"{name}_pair", xxhash64(text)
        wrapped = concat(
            lit("["), text, lit(',{"_seal":'), checksum.cast("string"), lit("}]")
        )
        pairs[pair] = try_parse_json(wrapped).try_cast(
            f"array<struct<{schema}, _seal: variant>>"
        )
        is_valid = (size(pair) == 2) & (
            get(pair, 1)["_seal"].try_cast("bigint") == checksum
        )
        objects[name] = when(is_valid, get(pair, 0))
    return with_columns_no_inline(df.withColumns(pairs), **objects).drop(*pairs)


def _payload_for_type(log_type: str) -> Column:
    return when(col("log_type") == log_type, col("raw_payload"))


@cache
def _envelope_fields() -> dict[str, Column]:
    entry = col("_entry")
    required = {
        "session": entry["trace"],
        "timestamp": entry["timestamp"],
        "log_type": entry["labels"]["type"],
        "request_id": entry["labels"]["request_id"],
    }
    incomplete = entry["textPayload"].isNull()
    for value in required.values():
        incomplete |= value.isNull()
    reason = when(entry.isNull(), payloads.BAD_JSON).when(
        incomplete, payloads.MISSING_FIELD
    )
    return {
        "insert_id": entry["insertId"],
        **{name: value.try_cast("string") for name, value in required.items()},
        "raw_payload": fill_null(substring_from_marker(entry["textPayload"], "{"), ""),
        "reject_reason": reason,
    }


@cache
def _payload_fields(rules: Rules) -> dict[str, Column]:
    parsed_by_type = {
        words.USER_REQUEST: payloads.parse_user_request(col("_user"), col("_query")),
        words.WEBHOOK_REQUEST: payloads.parse_webhook_request(col("_call"), rules),
        words.WEBHOOK_RESPONSE: payloads.parse_webhook_response(col("_reply")),
        words.AGENT_RESPONSE: payloads.parse_agent_response(
            col("raw_payload"), col("_intent")
        ),
    }
    columns = {name: lit(value) for name, value in DEFAULTS.items()}
    columns |= {"readable": lit(False), "reject_reason": lit(None)}
    for log_type, (fields, reject_reason, readable) in parsed_by_type.items():
        matches_type = col("log_type") == log_type
        for name, value in {
            **fields,
            "readable": readable,
            "reject_reason": reject_reason,
        }.items():
            columns[name] = when(matches_type, value).otherwise(columns[name])
    return columns | {
        "reject_reason": coalesce("reject_reason", columns["reject_reason"])
    }
