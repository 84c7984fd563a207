"""Schemas, field extraction and validation for the four payload formats."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    get,
    lit,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from chatledger import vocabulary as words
from chatledger.functions.numbers import decimal_number
from chatledger.functions.text import between, fill_null
from chatledger.rules import Rules

BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_PAYLOAD = "bad_payload"
EMPTY_ARRAY = "empty_array"
MISSING_INTENT = "missing_intent"
REJECT_REASONS = (BAD_JSON, MISSING_FIELD, BAD_PAYLOAD, EMPTY_ARRAY, MISSING_INTENT)

USER_REQUEST_SCHEMA = "query_input: string"
QUERY_INPUT_SCHEMA = """
    text: struct<textInputs: array<struct<text: string>>>,
    event: struct<name: string>
"""
# Scores are declared as strings because they are sometimes quoted.
WEBHOOK_REQUEST_SCHEMA = """
    queryResult: struct<
        queryText: string,
        intent: struct<displayName: string>,
        sentimentAnalysisResult: struct<
            queryTextSentiment: struct<score: string, magnitude: string>>>,
    originalDetectIntentRequest: struct<payload: struct<origin: string, userId: string>>
"""
WEBHOOK_RESPONSE_SCHEMA = """
    fulfillmentMessages: array<struct<text: struct<text: array<string>>>>,
    followupEventInput: struct<name: string>
"""

# Markers that precede the values in an agent response, and in a webhook's user id.
INTENT_MARKER = 'intent_name: "'
SPEECH_MARKER = 'speech: "'
CONFIDENCE_MARKER = "score: "
RATING_MARKER = "user feedback "
SHOPPER_MARKER = "extShopperId="


class ParsedPayload(NamedTuple):
    """Column expressions for a payload's extracted fields and validation status."""

    fields: dict[str, Column]
    reject_reason: Column
    readable: Column


def parse_user_request(body: Column, query_input: Column) -> ParsedPayload:
    """Extract the customer's message or triggered event from a user request."""
    inputs = query_input["text"]["textInputs"]
    return ParsedPayload(
        fields={
            "message": fill_null(get(inputs, 0)["text"], ""),
            "event": fill_null(query_input["event"]["name"], ""),
        },
        reject_reason=when(
            body.isNotNull() & body["query_input"].isNull(), MISSING_FIELD
        ).when(array_size(inputs) == 0, EMPTY_ARRAY),
        readable=query_input.isNotNull(),
    )


def parse_webhook_request(body: Column, rules: Rules) -> ParsedPayload:
    """Extract the intent, sentiment, channel and shopper id from a webhook request."""
    result = body["queryResult"]
    sentiment = result["sentimentAnalysisResult"]["queryTextSentiment"]
    caller = body["originalDetectIntentRequest"]["payload"]
    text = result["queryText"] if rules.read_webhook_text else None
    fields = {
        "message": when(body.isNull(), "").otherwise(text),
        "event": fill_null(result["intent"]["displayName"], ""),
        "sentiment_score": fill_null(decimal_number(sentiment["score"]), 0.0),
        "origin": fill_null(caller["origin"], words.SITE_ORIGIN),
        "ext_shopper_id": extract_shopper_id(caller["userId"]),
    }
    if rules.read_magnitude:
        fields["sentiment_magnitude"] = fill_null(
            decimal_number(sentiment["magnitude"]), 0.0
        )
    incomplete = body.isNotNull() & (result.isNull() | caller.isNull())
    return ParsedPayload(
        fields, when(incomplete, MISSING_FIELD), readable=body.isNotNull()
    )


def extract_shopper_id(user_id: Column) -> Column:
    """The first value of `extShopperId=ID&storeId=N`; its name is skipped, not checked."""
    value = substr(substring_index(user_id, "&", 1), lit(len(SHOPPER_MARKER) + 1))
    return when(value != "null", value).otherwise(words.UNKNOWN_SHOPPER)


def parse_webhook_response(body: Column) -> ParsedPayload:
    """Extract the first message and the follow-up event from a webhook response."""
    messages = body["fulfillmentMessages"]
    texts = get(messages, 0)["text"]["text"]
    return ParsedPayload(
        fields={
            "message": fill_null(get(texts, 0), ""),
            "event": fill_null(body["followupEventInput"]["name"], ""),
        },
        reject_reason=when(body.isNull(), BAD_PAYLOAD).when(
            (array_size(messages) == 0) | (array_size(texts) == 0), EMPTY_ARRAY
        ),
        readable=body.isNotNull(),
    )


def extract_agent_intent(body: Column) -> Column:
    """Extract the intent name from an agent response, or null if there is none."""
    return between(body, INTENT_MARKER, '"')


def parse_agent_response(body: Column, intent: Column) -> ParsedPayload:
    """Parse a plain-text agent response, using only the first occurrence of each marker."""
    rating = regexp_extract(body, f"{RATING_MARKER}([0-9]?)", 1).try_cast("bigint")
    return ParsedPayload(
        fields={
            "intent": intent,
            "message": fill_null(between(body, SPEECH_MARKER, '"'), ""),
            "match_confidence": fill_null(
                decimal_number(between(body, CONFIDENCE_MARKER, "\n")), 0.0
            ),
            "feedback_score": fill_null(
                when(intent == words.FEEDBACK_INTENT, rating), 0
            ),
        },
        reject_reason=when(intent.isNull(), MISSING_INTENT),
        readable=intent.isNotNull(),
    )
