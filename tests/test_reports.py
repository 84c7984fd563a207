"""Report edge cases with hand-computed expected results. All rows are synthetic."""

from datetime import date

from chatledger import vocabulary as words
from chatledger.functions.times import DAY, HOUR
from chatledger.operators.versions import dedupe_summaries
from chatledger.reports import activity, audits, content, exchanges, flow, shoppers
from chatledger.schemas import LOG_LINE, SUMMARY, TRANSCRIPT
from tests.compare import assert_same_rows
from tests.made_up import (
    FALLBACK,
    make_user_request,
    make_df,
    log_row,
    utc_time,
    naive_time,
    parsed_logs,
)

MIDNIGHT_OFFSET = 12 * HOUR
WEEK = 7 * DAY


def line(key, seconds, **fields):
    return {"record_lookup_key": key, "timestamp": utc_time(seconds), **fields}


def test_peak_concurrency_includes_shared_endpoints_and_idle_days(spark):
    spans = {
        "a": (0, 10),
        "b": (10, 20),
        "c": (20.000001, 30),
        "long": (40, MIDNIGHT_OFFSET + DAY),
    }
    transcript_df = make_df(
        spark, [line(key, second) for key in spans for second in spans[key]], TRANSCRIPT
    )
    assert_same_rows(
        activity.peak_concurrency(transcript_df),
        [
            (date(2024, 3, 10), 4, 2, naive_time(10)),
            (date(2024, 3, 11), 1, 1, naive_time(MIDNIGHT_OFFSET)),
            (date(2024, 3, 12), 1, 1, naive_time(MIDNIGHT_OFFSET + DAY)),
        ],
    )


def test_prior_week_window_includes_lower_bound_and_excludes_ties(spark):
    start_times = {"a": 0, "b": 0, "c": DAY - 0.5, "d": WEEK, "e": WEEK + 0.000001}
    rows = [
        {"record_key": key, "timestamp": utc_time(start), "ext_shopper_id": "1"}
        for key, start in start_times.items()
    ]
    assert_same_rows(
        shoppers.repeat_contacts(make_df(spark, rows, SUMMARY)).drop("ext_shopper_id"),
        [
            ("a", "b", 0, 0, False),
            ("b", "c", DAY - 1, 0, False),
            ("c", "d", WEEK - DAY, 2, True),
            ("d", "e", 0, 3, False),
            ("e", None, None, 2, True),
        ],
    )


def test_fallback_baseline_uses_previous_seven_calendar_days(spark):
    intents_by_day = {0: [FALLBACK], 1: ["a", "a", "a", FALLBACK], 8: [FALLBACK] * 12}
    rows = [
        line(str(index), day * DAY, intent=intent)
        for day, intents in intents_by_day.items()
        for index, intent in enumerate(intents)
    ]
    spikes_df = activity.fallback_rate_spikes(make_df(spark, rows * 2, TRANSCRIPT))
    assert_same_rows(
        spikes_df.select("answers", "baseline", "z", "spike"),
        [(1, None, None, False), (4, 1.0, None, False), (12, 0.25, 6.0, True)],
    )


def test_sentiment_shift_reports_earliest_drop_on_tie(spark):
    scores = {"falls": [0.5, 0.0, 1.0, 0.5], "rises": [0.0, 0.5]}
    rows = [
        line(key, 100 * turn, sentiment_score=score, sentiment_magnitude=1.0)
        for key in scores
        for turn, score in enumerate(scores[key])
    ]
    assert_same_rows(
        content.sentiment_shift(make_df(spark, rows, TRANSCRIPT)),
        [
            ("falls", 4, 0.5, 0.5, 0.0, 0.5, naive_time(100)),
            ("rises", 2, 0.0, 0.5, 0.5, 0.0, None),
        ],
    )


def test_dedupe_keeps_most_complete_version_without_merging_rows(spark):
    versions = [
        {"record_key": "k", "conversation_depth": None, "csat": 5, "origin": "SITE"},
        {"record_key": "k", "conversation_depth": 0, "csat": 4, "origin": None},
        *[{"record_key": "k", "conversation_depth": 0, "csat": None, "origin": "BM"}]
        * 2,
    ]
    deduped_df = dedupe_summaries(make_df(spark, versions, SUMMARY))
    assert_same_rows(
        deduped_df.select("origin", "csat", "copies", "versions"), [("BM", None, 4, 3)]
    )


def test_fallback_streak_spans_minutes_and_skips_non_answer_rows(spark):
    intents = [FALLBACK, "", FALLBACK, "a", FALLBACK, "b", FALLBACK, FALLBACK, FALLBACK]
    logs_df = parsed_logs(
        spark, [log_row(50 * n, intent=intent) for n, intent in enumerate(intents)]
    )
    assert_same_rows(
        flow.fallback_streaks(logs_df),
        [
            ("s", 1, 2, naive_time(0), None, "a"),
            ("s", 6, 3, naive_time(300), "b", None),
        ],
    )


def test_webhook_error_takes_precedence_over_response(spark):
    calls = {
        "failed": [(0, words.WEBHOOK_RESPONSE), (9, words.WEBHOOK_ERROR)],
        "answered": [(-0.002, words.WEBHOOK_RESPONSE), (5, words.WEBHOOK_RESPONSE)],
        "silent": [(1, words.WEBHOOK_REQUEST), ("soon", words.WEBHOOK_RESPONSE)],
    }
    rows = [
        log_row(time, request_id=request_id, log_type=log_type, event=None)
        for request_id in calls
        for time, log_type in [(0, words.WEBHOOK_REQUEST), *calls[request_id]]
    ]
    health_df = exchanges.webhook_health(parsed_logs(spark, rows))
    assert_same_rows(health_df, [("", 3, 1, 1, 1, 1 / 3, -2.0, -2.0)])


def test_line_counts_as_duplicate_only_if_seen_in_earlier_file(spark):
    files = {
        "0.json": [make_user_request()],
        "y/m/d/1.json": [make_user_request(), "", ""],
        "y/m/d/2.json": [make_user_request()] * 2,
    }
    rows = [
        (path, n, text) for path in files for n, text in enumerate(files[path], start=1)
    ]
    health_df = audits.log_file_health(make_df(spark, rows, LOG_LINE))
    assert_same_rows(
        health_df.select("file_path", "refused", "repeats"),
        [("0.json", 0, 0), ("y/m/d/1.json", 2, 0), ("y/m/d/2.json", 0, 2)],
    )
