"""Tests for summaries, transcripts and sessionization, using synthetic conversations."""

import random
from functools import reduce
from operator import add

import pytest

from chatledger import vocabulary as words
from chatledger.operators import conversations, sessions
from chatledger.rules import Rules
from chatledger.runtime import Scratch
from tests.compare import assert_same_rows
from tests.made_up import FALLBACK, log_timestamp, log_row, naive_time, parsed_logs

GREETING = [log_row(0, message="hi"), log_row(5, intent="Greeting", message="welcome")]
WHOLE_SECOND = "2024-03-10T12:00:00Z"
HALF_PAST = "2024-03-10T12:00:00.5Z"

CONVERSATIONS = {
    "ordinary": [
        *GREETING,
        log_row(60, message="nice day", sentiment_score=0.8, sentiment_magnitude=0.08),
        log_row(65, intent="chat.about", message="it is"),
        log_row(65, message="five stars", feedback_score=5),
        log_row(119, message="xyzzy"),
        log_row(125, intent=FALLBACK, message="pardon?"),
    ],
    "only a greeting": [{**row, "origin": "BM"} for row in GREETING],
    "out of order": [
        *GREETING,
        log_row(0, message="a person please"),
        log_row(5, intent=words.ESCALATION_INTENT, message="phone us"),
    ],
    "speakers": [
        log_row(0, message="hi"),
        log_row(1, message="Hi"),
        log_row(2, message="opening", event="WELCOME"),
        log_row(3, message=None, event=None, log_type=words.WEBHOOK_REQUEST),
        log_row(4, message="audit", log_type="request_audit"),
        log_row(5, message="handover", log_type="handover_request"),
    ],
    "fallback words": [
        log_row(intent=intent)
        for intent in ["a", "Fallback", "a fallback", "Fallback Fallback", FALLBACK]
    ],
    "opens with a fallback": [log_row(0, intent=FALLBACK), log_row(100), log_row(200)],
    "lone fallback": [log_row(0, intent=FALLBACK)],
    "text order": [log_row(WHOLE_SECOND), log_row(HALF_PAST)],
    "malformed first": [log_row(0), log_row("1710072000000")],
    "last values": [
        log_row(2, feedback_score=3, ext_shopper_id=""),
        log_row(1, feedback_score=5, ext_shopper_id="1", origin="UNKNOWN"),
        log_row(3, feedback_score=-1, origin=None),
    ],
    "": [log_row(0)],
    "null time": [log_row(0), log_row(None), log_row(500)],
    "null type": [log_row(0), log_row(500, log_type=None)],
    None: [log_row(0)],
}
FAILED_SESSIONS = {"null time", "null type", None}


class ConversationResults:
    def __init__(self, logs, rules=Rules()):
        with Scratch(logs.sparkSession) as scratch:
            summaries = conversations.summarize(scratch, logs, rules=rules).collect()
        self.summary = {row.session: row for row in summaries}
        self._lines = (
            conversations.transcribe(logs, rules=rules).orderBy("turn_index").collect()
        )

    def lines(self, session, column):
        return [line[column] for line in self._lines if line.session == session]


@pytest.fixture(scope="module")
def logs(spark):
    rows = [
        {**row, "session": name}
        for name, session_rows in CONVERSATIONS.items()
        for row in session_rows
    ]
    return parsed_logs(spark, rows)


@pytest.fixture(scope="module")
def built(logs):
    return ConversationResults(logs)


def test_builds_summary_and_transcript_for_typical_conversation(built):
    expected = (
        f"ordinary_{log_timestamp(0)}",
        log_timestamp(0),
        "ordinary",
        1,
        False,
        "SITE",
        3,
        5,
        0.021,
        "undefined",
    )
    assert built.summary["ordinary"][1:] == expected
    assert built.lines("ordinary", "turn_index") == [1, 2, 3, 4, 5, 6, 7]
    expected_utterances = ["", "", "nice day", "", "five stars", "xyzzy", ""]
    assert built.lines("ordinary", "customer") == expected_utterances
    assert built.lines("ordinary", "fallback_trigger") == [*[False] * 5, True, False]
    assert set(built.lines("ordinary", "record_lookup_key")) == {expected[0]}


def test_greeting_only_conversation_has_zero_depth(built):
    summary = built.summary["only a greeting"]
    assert (summary.conversation_depth, summary.origin, summary.csat) == (0, "BM", -1)
    assert summary.sentiment_score == 0.0


def test_timestamp_ties_are_broken_by_arrival_order(built):
    assert built.summary["out of order"].escalated
    assert built.lines("out of order", "agent") == ["hi", "", "welcome", "phone us"]


def test_classifies_customer_and_agent_turns(built):
    assert built.lines("speakers", "customer") == ["", "Hi", "", None, "", "handover"]
    assert built.lines("speakers", "agent") == ["hi", "", "opening", "", "audit", ""]
    assert built.summary["speakers"].conversation_depth == 3


def test_fallback_count_excludes_intents_starting_with_fallback(built):
    assert built.summary["fallback words"].num_fallback_triggered == 1


def test_fallback_on_first_line_flags_last_line_as_trigger(built):
    assert built.lines("opens with a fallback", "fallback_trigger") == [
        False,
        False,
        True,
    ]
    assert built.lines("lone fallback", "fallback_trigger") == [True]


def test_timestamps_are_sorted_lexicographically(built):
    assert built.summary["text order"].record_key == f"text order_{HALF_PAST}"
    assert built.summary["malformed first"].timestamp == "1710072000000"


def test_summary_uses_latest_rating_and_shopper_id(built):
    summary = built.summary["last values"]
    assert (summary.csat, summary.ext_shopper_id, summary.origin) == (3, "", "SITE")


def test_empty_session_id_is_valid(built):
    assert built.summary[""].record_key == f"_{log_timestamp(0)}"


def test_failed_conversations_are_fully_dropped_and_reported(logs, built):
    assert set(built.summary) == set(CONVERSATIONS) - FAILED_SESSIONS
    assert not any(built.lines(session, "turn_index") for session in FAILED_SESSIONS)
    failed_df = conversations.find_failed_conversations(logs)
    assert_same_rows(
        failed_df.drop("reject_reason"),
        [("null time", 3, 1, 0), ("null type", 2, 0, 1), (None, 1, 0, 0)],
    )
    assert conversations.get_failed_rows(logs, failed_df).count() == 6


def test_skip_webhook_turns(logs):
    corrected = ConversationResults(logs, Rules(skip_webhook_turns=True))
    assert corrected.summary["speakers"].conversation_depth == 2
    assert corrected.lines("speakers", "customer")[3] is None


def test_fallback_anywhere(logs):
    corrected = ConversationResults(logs, Rules(fallback_anywhere=True))
    assert corrected.summary["fallback words"].num_fallback_triggered == 3
    assert corrected.lines("fallback words", "fallback_trigger") == [
        True,
        False,
        True,
        True,
        False,
    ]


def test_no_trigger_wrap(logs):
    corrected = ConversationResults(logs, Rules(no_trigger_wrap=True))
    assert not any(corrected.lines("opens with a fallback", "fallback_trigger"))


def test_order_by_instant(logs):
    corrected = ConversationResults(logs, Rules(order_by_instant=True))
    assert corrected.summary["text order"].timestamp == WHOLE_SECOND
    assert corrected.lines("malformed first", "timestamp") == [
        log_timestamp(0),
        "1710072000000",
    ]


def test_sentiment_is_summed_in_row_order_for_deterministic_rounding(spark):
    rng = random.Random(0)

    def compute_score(terms):
        return round(
            reduce(add, [score * magnitude for score, magnitude in terms]) / len(terms),
            3,
        )

    sentiments = {
        f"s{number}": [
            (rng.randint(-10, 10) / 10, rng.randint(1, 30) / 10) for _ in range(4)
        ]
        for number in range(300)
    }
    assert any(
        compute_score(terms) != compute_score(terms[::-1])
        for terms in sentiments.values()
    )
    rows = [
        log_row(
            40 * turn,
            session=session,
            sentiment_score=score,
            sentiment_magnitude=magnitude,
        )
        for session, terms in sentiments.items()
        for turn, (score, magnitude) in enumerate(terms)
    ]
    rng.shuffle(rows)
    with Scratch(spark) as scratch:
        logs_df = parsed_logs(spark, rows).repartition(5)
        summaries = conversations.summarize(scratch, logs_df).collect()
    scores = {summary.session: summary.sentiment_score for summary in summaries}
    assert scores == {
        session: compute_score(terms) for session, terms in sentiments.items()
    }


def test_sessionize_measures_gaps_in_whole_seconds(spark):
    times = [0, 899.999, 1_799.001, 1_799.001, "later", None]
    logs_df = parsed_logs(spark, [*map(log_row, times), log_row(0, session=None)])
    assert_same_rows(
        sessions.sessionize(logs_df, 900),
        [
            ("s", 1, naive_time(0), naive_time(1_799), 2, f"s_{log_timestamp(0)}"),
            (
                "s",
                2,
                naive_time(1_799),
                naive_time(2_699),
                2,
                f"s_{log_timestamp(1_799.001)}",
            ),
        ],
    )
    assert_same_rows(
        sessions.with_window_start(logs_df, 900).select("seq", "window_start"),
        [
            (1, naive_time(0)),
            (2, naive_time(0)),
            (3, naive_time(1_799)),
            (4, naive_time(1_799)),
        ],
    )


def test_supports_sub_minute_session_gaps(spark):
    logs_df = parsed_logs(spark, map(log_row, [0, 9, 19, 20]))
    window_starts_df = sessions.with_window_start(logs_df, 10).select("window_start")
    assert_same_rows(
        window_starts_df, [(naive_time(second),) for second in (0, 0, 19, 19)]
    )
    sensitivity_df = sessions.gap_sensitivity(logs_df, [11, 10])
    assert_same_rows(sensitivity_df, [(10, 2, 1, 2, 5.0), (11, 1, 0, 4, 20.0)])
