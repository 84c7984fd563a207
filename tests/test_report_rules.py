"""Test tie-breaking, null handling and boundary conditions in the reports.

All rows are synthetic. Expected values are calculated by hand from the report definitions.
"""

from datetime import date

from chatledger import vocabulary as words
from chatledger.functions.times import DAY, HOUR
from chatledger.reports import (
    activity,
    audits,
    content,
    exchanges,
    flow,
    shoppers,
    tuning,
)
from chatledger.schemas import (
    COUNT,
    LOG_LINE,
    SUMMARY,
    SUMMARY_CSV,
    TEXT,
    TRANSCRIPT,
    build_schema,
)
from chatledger.streaming.admission import route_messages
from tests.compare import assert_same_rows
from tests.made_up import (
    FALLBACK,
    make_user_request,
    log_timestamp,
    make_df,
    log_row,
    messages,
    utc_time,
    naive_time,
    parsed_logs,
)

SUPPORT = words.ESCALATION_INTENT
# The base test date is a Sunday, so a new week starts at the following midnight.
SUNDAY = date(2024, 3, 10)
MONDAY = date(2024, 3, 11)
MIDNIGHT = 12 * HOUR


def summary(key, seconds=0, **fields):
    return {
        "record_key": key,
        "timestamp": None if seconds is None else utc_time(seconds),
        **fields,
    }


def line(key, seconds=0, **fields):
    return {
        "record_lookup_key": key,
        "timestamp": summary(key, seconds)["timestamp"],
        **fields,
    }


def make_journeys_df(spark, **intents_by_session):
    rows = [
        log_row(session=session, intent=intent)
        for session in intents_by_session
        for intent in intents_by_session[session]
    ]
    return parsed_logs(spark, rows)


def test_transitions_use_null_endpoints_and_break_ties_by_arrival_order(spark):
    assert_same_rows(
        flow.intent_transitions(
            make_journeys_df(spark, s=["a", "a", "", "a", "b"], t=["b"])
        ),
        [
            (None, "a", 1, 1, 0.5),
            (None, "b", 1, 1, 0.5),
            ("a", "a", 2, 1, 2 / 3),
            ("a", "b", 1, 1, 1 / 3),
            ("b", None, 2, 2, 1.0),
        ],
    )


def test_intent_paths_are_order_sensitive_and_break_ties_lexicographically(
    spark, scratch
):
    logs_df = make_journeys_df(
        spark, p="abaca", q="aabaca", r="acaba", s="acaba", t="z", u="z", v="z", w="y"
    )
    assert_same_rows(
        flow.top_intent_paths(scratch, logs_df, limit=2),
        [(1, "z", 3, None), (2, "a > b > a > c > a", 2, None)],
    )


def test_top_path_candidates_exclude_duplicate_long_paths_outside_limit(spark, scratch):
    paths = {"long": "ab" * 15_000, "twin": "ab" * 15_000, "x": "c", "y": "c", "z": "c"}
    rows = [
        (session, n, step, 0)
        for session in paths
        for n, step in enumerate(paths[session], start=1)
    ]
    schema = build_schema(session=TEXT, position=COUNT, step=TEXT, feedback_score=COUNT)
    steps_df = make_df(spark, rows, schema)
    assert_same_rows(
        flow.find_top_path_candidates(scratch, steps_df, 1).select("session"), [("x",)]
    )


def test_escalation_lead_up_uses_only_first_escalation(spark):
    intents = {0.9: "a", 1: FALLBACK, 2.1: SUPPORT, 3: "b", 4: SUPPORT}
    rows = [log_row(time, intent=intent) for time, intent in intents.items()]
    rows += [
        log_row("soon", session="odd", intent=SUPPORT),
        log_row(session="calm", intent="a"),
    ]
    assert_same_rows(
        flow.escalation_lead_up(parsed_logs(spark, rows)),
        [("s", 2, 1, "a", 2, 2), ("odd", 0, 0, None, None, 0)],
    )


def test_daily_kpis_deduplicate_by_max_conversation_depth_and_skip_nulls(spark):
    rows = [
        summary("a", conversation_depth=1, csat=1),
        summary("a", conversation_depth=2, csat=9, escalated=True, sentiment_score=0.1),
        summary(
            "b",
            MIDNIGHT - 1e-6,
            conversation_depth=0,
            csat=-1,
            num_fallback_triggered=1,
        ),
        summary("c", MIDNIGHT, origin="BM"),
        summary("undated", None),
        summary(None),
    ]
    sunday_kpis = (2, 1, 1, 0.5, 1.0, 1, 9.0, 0.1)
    monday_kpis = (1, 0, 0, 0.0, None, 0, None, None)
    assert_same_rows(
        activity.daily_kpis(make_df(spark, rows, SUMMARY)),
        [
            ("day_origin", SUNDAY, None, *sunday_kpis),
            ("day", SUNDAY, None, *sunday_kpis),
            ("day_origin", MONDAY, "BM", *monday_kpis),
            ("day", MONDAY, None, *monday_kpis),
            ("total", None, None, 3, 1, 1, 1 / 3, 1.0, 1, 9.0, 0.1),
        ],
    )


def test_fallback_utterances_are_normalized_and_counted_by_conversation(spark):
    utterances = [("a", 1, " My\t\nCart"), ("a", 5, "my cart"), ("b", 2, "MY CART ")]
    utterances += [
        (None, 9, "my cart"),
        ("a", None, "é"),
        ("a", 0, "z"),
        ("a", 0, " \r"),
        ("a", 0, None),
    ]
    rows = [
        line(key, time, customer=text, fallback_trigger=True)
        for key, time, text in utterances
    ]
    transcript_df = make_df(
        spark, [*rows, line("c", customer="z", fallback_trigger=False)], TRANSCRIPT
    )
    assert_same_rows(
        content.top_fallback_utterances(transcript_df),
        [
            (1, "my cart", 2, naive_time(5)),
            (2, "z", 1, naive_time(0)),
            (3, "é", 1, None),
        ],
    )


def test_shopper_profiles_break_ties_by_key_and_by_intent(spark):
    summaries = [
        summary(
            "a",
            5,
            ext_shopper_id="01",
            csat=5,
            num_fallback_triggered=2,
            escalated=True,
        ),
        summary("b", 5, ext_shopper_id="01", csat=1, origin="BM"),
        summary("c", 9, ext_shopper_id="01", csat=-1),
        summary("d", ext_shopper_id="1"),
        *(
            summary(f"{shopper_id}?", ext_shopper_id=shopper_id)
            for shopper_id in (None, "", "undefined")
        ),
    ]
    lines = [*[line("a", intent="y")] * 3, line("b", intent="x")]
    lines += [line(key, intent="") for key in "ab"]
    assert_same_rows(
        shoppers.shopper_profiles(
            make_df(spark, summaries, SUMMARY), make_df(spark, lines, TRANSCRIPT)
        ),
        [
            ("01", 3, 1, 1, 2, naive_time(5), naive_time(9), 1, "x"),
            ("1", 1, 0, 0, 0, naive_time(0), naive_time(0), None, None),
        ],
    )


def test_retention_cohort_weeks_start_on_monday(spark):
    visits = {
        "1": [MIDNIGHT - 1, MIDNIGHT, MIDNIGHT],
        "2": [0, 15 * DAY],
        "3": [MIDNIGHT],
        "": [0],
    }
    rows = [
        summary(None, time, ext_shopper_id=shopper_id)
        for shopper_id in visits
        for time in visits[shopper_id]
    ]
    week = date(2024, 3, 4)
    assert_same_rows(
        shoppers.shopper_retention(make_df(spark, rows, SUMMARY)),
        [
            (week, 0, 2, 2, 1.0),
            (week, 1, 1, 2, 0.5),
            (week, 3, 1, 2, 0.5),
            (MONDAY, 0, 1, 1, 1.0),
        ],
    )


def test_reconciliation_assigns_entries_to_earliest_day_in_archive_or_topic(spark):
    archived = [make_user_request(insertId="a", time=MIDNIGHT)] * 2 + [
        make_user_request(insertId="b"),
        make_user_request(),
    ]
    lines = [("y/m/d/1.json", n, text) for n, text in enumerate(archived, start=1)]
    lines.append(("stray.json", 1, make_user_request(insertId="A", time=MIDNIGHT)))
    published = [
        make_user_request(insertId="a"),
        *[make_user_request(insertId="A", time=MIDNIGHT)] * 3,
    ]
    published.append(make_user_request(insertId="c", time="?"))
    topic_df = messages(spark, [(1, 0, text) for text in published])
    assert_same_rows(
        audits.archive_topic_reconciliation(make_df(spark, lines, LOG_LINE), topic_df),
        [(SUNDAY, 1, 1, 0, 1, 0), (MONDAY, 0, 0, 1, 0, 2)],
    )


def test_warehouse_integrity_reports_first_failed_check_per_key(spark):
    fallback_counts = [
        (None, 0),
        ("bare", 0),
        ("twice", 0),
        ("twice", 1),
        ("ok", 1),
        ("unstated", None),
    ]
    summaries = [
        summary(key, num_fallback_triggered=count) for key, count in fallback_counts
    ]
    lines = [
        line(key, intent="Fallback") for key in (None, "orphan", "twice", "unstated")
    ]
    lines.append(line("ok", intent=FALLBACK, fallback_trigger=True))
    input_dfs = make_df(spark, summaries, SUMMARY), make_df(spark, lines, TRANSCRIPT)
    assert_same_rows(
        audits.warehouse_integrity(*input_dfs),
        [
            (None, "null_key", 1, 1, 0, 0, 0),
            ("orphan", "no_summary", 0, 1, None, 0, 0),
            ("bare", "no_lines", 1, 0, 0, 0, 0),
            ("twice", "repeated", 2, 1, 1, 0, 0),
            ("ok", "ok", 1, 1, 1, 1, 1),
            ("unstated", "mismatch", 1, 1, None, 0, 0),
        ],
    )


def test_export_reconciliation_matches_key_when_any_row_pair_is_equal(spark):
    export_rows = [
        {"record_key": key, "timestamp": log_timestamp(0)}
        for key in ("same", "other", "file")
    ]
    export_rows.append({"record_key": "undated", "timestamp": "soon"})
    table_rows = [
        summary("same", origin=""),
        summary("same", csat=1),
        summary("other", 0.000001),
    ]
    table_rows += [summary("undated", None), summary("table"), summary("")]
    input_dfs = make_df(spark, export_rows, SUMMARY_CSV), make_df(
        spark, table_rows, SUMMARY
    )
    assert_same_rows(
        audits.export_reconciliation(*input_dfs),
        [
            ("same", "match", 1, 2),
            ("undated", "match", 1, 1),
            ("other", "differs", 1, 1),
            ("file", "file_only", 1, 0),
            ("table", "table_only", 0, 1),
        ],
    )


def test_batch_and_stream_are_equal_only_when_all_columns_match(spark):
    def make_summaries_df(*sessions, csat):
        rows = [
            summary(session, session_id=session, conversation_depth=2)
            for session in sessions
        ]
        rated_row = summary(
            "rated", session_id="rated", conversation_depth=2, csat=csat
        )
        return make_df(spark, [*rows, rated_row], SUMMARY)

    input_dfs = make_summaries_df("", "b", "x", csat=1), make_summaries_df(
        "", "s", "x", "x", csat=2
    )
    assert_same_rows(
        audits.batch_stream_differences(*input_dfs),
        [
            ("", "equal", 2, 1, 2),
            ("b", "batch_only", 2, 0, None),
            ("s", "stream_only", None, 1, 2),
            ("x", "split", 2, 2, 4),
            ("rated", "differs", 2, 1, 2),
        ],
    )


def test_message_exactly_at_lateness_threshold_is_not_late(spark):
    published = [
        (10, make_user_request()),
        (10.001, make_user_request()),
        (61, make_user_request()),
        (61, make_user_request(session=None)),
        (99, "noise"),
    ]
    routed_df = route_messages(
        messages(spark, [(n, *message) for n, message in enumerate(published)])
    )
    assert_same_rows(
        tuning.lateness_sensitivity(routed_df, [10, 61]),
        [(10, 3, 0.75, 1), (61, 0, 0.0, 0)],
    )


def test_exchange_pairs_earliest_request_and_response_even_with_negative_latency(spark):
    rows = [
        log_row("2024-03-10T12:00:01.5Z", message="sorts first as text"),
        log_row("2024-03-10T12:00:01Z", message="first"),
        log_row(1, message="same instant"),
        log_row(0, intent="a", message="reply", match_confidence=0.5),
        log_row(2, log_type=words.WEBHOOK_REQUEST),
        log_row(3, request_id="unasked", intent="b"),
        log_row("soon", request_id="unasked"),
        log_row(request_id=""),
    ]
    assert_same_rows(
        exchanges.pair_exchanges(parsed_logs(spark, rows)),
        [
            (
                "s",
                "r",
                naive_time(1),
                "first",
                naive_time(0),
                "a",
                "reply",
                0.5,
                -1_000_000,
                3,
                True,
            ),
            ("s", "unasked", None, None, naive_time(3), "b", "", 0.0, None, 0, False),
        ],
    )


def test_intent_performance_deduplicates_responses_and_counts_distinct_conversations(
    spark,
):
    responses = [
        ("a", 0, 0.1),
        ("a", 0, 0.7),
        ("a", None, 0.6),
        ("b", 0, None),
        ("lost", 0, 0.8),
    ]
    lines = [
        line(key, time, intent="x", match_confidence=confidence)
        for key, time, confidence in responses
    ]
    lines += [line("lost", intent="y"), line(None, intent="x"), line("a", intent="")]
    summaries = [summary("a", escalated=True, csat=4), summary("b", csat=-1)]
    input_dfs = make_df(spark, lines, TRANSCRIPT), make_df(spark, summaries, SUMMARY)
    assert_same_rows(
        content.intent_performance(*input_dfs),
        [("x", 4, 0.7, 1, 3, 2, 0.5, 4.0), ("y", 1, None, 0, 1, 0, None, None)],
    )
