"""Test models for holdout accuracy and data leakage. Hand-built chat turns are synthetic."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from chatledger.models import outcomes, utterances, volume
from chatledger.models.escalation_chain import escalation_probability
from chatledger.plans import insights, sql
from chatledger.schemas import SUMMARY, TRANSCRIPT
from chatledger.sources.dataset import load
from chatledger.vocabulary import ESCALATION_INTENT
from tests.compare import assert_same_rows, run_query, rows_of
from tests.made_up import FALLBACK, START, make_df, log_row, utc_time, parsed_logs
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def rmse(pairs):
    return math.sqrt(fmean((a - b) ** 2 for a, b in pairs))


def query_journeys(data_dir):
    query = "SELECT session, list(intent ORDER BY position) FROM ({{answers}}) GROUP BY session"
    return dict(rows_of(run_query(data_dir, sql.expand_template(query))))


def test_escalation_model_meets_auc_and_calibration_targets_on_holdout(spark, large):
    rows = rows_of(insights.predict_escalation(spark, large))
    positive_scores, negative_scores = (
        [p for _, outcome, p in rows if outcome is label] for label in (True, False)
    )
    assert len(rows) >= 500
    assert (
        fmean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
        >= 0.65
    )
    assert fmean(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores) / len(rows), abs=0.06
    )


def test_escalation_model_scores_eligible_sessions_with_correct_labels(spark, odd):
    query = "SELECT session FROM parsed_logs GROUP BY 1 HAVING min(timestamp) >= '2024-03-08'"
    holdout_sessions = run_query(odd, query)["session"].to_pylist()
    expected = [
        (session, ESCALATION_INTENT in intents)
        for session, intents in query_journeys(odd).items()
        if len(intents) >= 3
        and ESCALATION_INTENT not in intents[:3]
        and session in holdout_sessions
    ]
    rows = rows_of(insights.predict_escalation(spark, odd))
    assert_same_rows([row[:2] for row in rows], expected)
    assert expected and all(0 <= row[2] <= 1 for row in rows)


def test_opening_features_do_not_leak_later_rows(spark):
    opening_rows = [
        log_row(second, intent="a", match_confidence=0.5) for second in range(3)
    ]
    later_rows = [
        log_row(3, sentiment_score=-1.0, sentiment_magnitude=1.0),
        log_row(4, intent=FALLBACK),
        log_row(5, intent=ESCALATION_INTENT),
    ]
    opening_features, full_session_features = (
        outcomes.build_opening_features(parsed_logs(spark, rows)).head().asDict()
        for rows in (opening_rows, opening_rows + later_rows)
    )
    assert full_session_features == {**opening_features, "escalated": True}


def test_csat_predictions_do_not_depend_on_holdout_labels(spark, scratch, odd):
    cutoff = insights.RATINGS_TRAIN_BEFORE
    summaries_df = load(spark, odd, "analytic_records")
    masked_df = summaries_df.withColumn(
        "csat", when(col("timestamp") < cutoff, col("csat"))
    )
    unique_keys_df = summaries_df.groupBy("record_key").count().filter("count = 1")
    unmasked_rows, masked_rows = (
        rows_of(
            outcomes.predict_csat(
                scratch, df.join(unique_keys_df, "record_key", "semi"), cutoff
            )
        )
        for df in (summaries_df, masked_df)
    )
    assert_same_rows(
        [row[::2] for row in unmasked_rows], [row[::2] for row in masked_rows]
    )
    assert {row[1] for row in unmasked_rows} == {None, 1, 5}
    assert all(1 <= row[2] <= 5 for row in unmasked_rows)


def test_suggestions_match_actual_intents_for_non_fallback_utterances(spark, large):
    rows = insights.suggest_fallback_intents(spark, large).collect()
    non_fallback_rows = [row for row in rows if not row.is_fallback]
    assert len(non_fallback_rows) >= 300
    assert fmean(row.suggested_intent == row.intent for row in non_fallback_rows) >= 0.8
    assert all(0 <= row.confidence <= 1 for row in rows)


def make_exchanges_df(spark, *exchanges):
    rows = []
    for request_id, (second, utterance, intent) in enumerate(exchanges):
        rows.append(log_row(second, message=utterance, request_id=str(request_id)))
        rows.append(log_row(second, intent=intent, request_id=str(request_id)))
    return parsed_logs(spark, rows)


def test_suggestions_depend_only_on_the_utterance_and_tolerate_typos(spark, scratch):
    training = [
        (-1, "track my order", "order"),
        (-1, "open hours", "hours"),
        (-1, "x", FALLBACK),
    ]
    holdout = [
        (0, "trakc my ordr", FALLBACK),
        (0, "TRAKC my Ordr", "unseen"),
        (0, " ", "hours"),
    ]
    suggestions_df = utterances.suggest_intents(
        scratch, make_exchanges_df(spark, *training, *holdout), START
    )
    typo, mixed_case, blank = (row[-2:] for row in sorted(rows_of(suggestions_df)))
    assert typo == mixed_case
    assert typo[0] == "order"
    assert blank[0] in ("order", "hours")


def test_suggestions_handle_one_or_zero_training_intents(spark, scratch):
    for training, expected in [
        ([(-1, "hello", "greet")], ("greet", 1.0)),
        ([], (None, None)),
    ]:
        logs_df = make_exchanges_df(spark, *training, (0, "a", "b"))
        suggestions_df = utterances.suggest_intents(scratch, logs_df, START)
        assert_same_rows(
            suggestions_df.select("suggested_intent", "confidence"), [expected]
        )


def test_topics_cluster_utterances_with_shared_words(spark, large):
    rows = rows_of(insights.fallback_topics(spark, large))
    topic_sizes = Counter(topic for *_, topic in rows)
    assert len(rows) >= 300
    assert len(topic_sizes) >= 8
    assert max(topic_sizes.values()) <= len(rows) / 2
    similarities = defaultdict(list)
    for (a, topic_a), (b, topic_b) in combinations(
        [(set(r[0].split(" ")), r[2]) for r in rows], 2
    ):
        similarities[topic_a == topic_b].append(len(a & b) / len(a | b))
    assert fmean(similarities[True]) >= 3 * fmean(similarities[False])


def test_each_fallback_utterance_is_assigned_one_deterministic_topic(spark, odd):
    query = "SELECT utterance, count(*) FROM ({{utterances}}) WHERE fallback_trigger GROUP BY 1"
    rows = rows_of(insights.fallback_topics(spark, odd))
    assert_same_rows(
        [row[:2] for row in rows], rows_of(run_query(odd, sql.expand_template(query)))
    )
    assert {row[2] for row in rows} <= set(range(12))
    assert_same_rows(insights.fallback_topics(spark, odd), rows)


@pytest.mark.parametrize("texts", [[], ["a"], ["a a", "a a a"], ["a", "b", "c"]])
def test_clustering_handles_fewer_utterances_than_topics(spark, scratch, texts):
    fallback_rows = [{"customer": text, "fallback_trigger": True} for text in texts]
    topics_df = utterances.cluster_fallback_utterances(
        scratch, make_df(spark, fallback_rows, TRANSCRIPT)
    )
    assert_same_rows(
        topics_df.select("utterance", col("topic").between(0, 11)),
        [(text, True) for text in texts],
    )


def test_volume_forecast_outperforms_mean_baseline(spark, large):
    from_clause = "FROM analytic_records WHERE record_key IS NOT NULL"
    start_times = run_query(
        large, f"SELECT min(timestamp) {from_clause} GROUP BY record_key"
    )
    hourly_counts = Counter(
        t.replace(minute=0, second=0, microsecond=0)
        for (t,) in rows_of(start_times)
        if t
    )
    rows = sorted(rows_of(insights.forecast_hourly_volume(spark, large)))
    baseline = sum(
        count for hour, count in hourly_counts.items() if hour < rows[0][0]
    ) / (53 * 24)
    assert len(rows) == 168
    assert all(
        actual == hourly_counts[hour] and forecast >= 0
        for hour, actual, forecast in rows
    )
    assert rmse(row[1:] for row in rows) <= 0.9 * rmse(
        (row[1], baseline) for row in rows
    )


def test_forecast_does_not_leak_data_from_forecast_week(spark):
    def run_forecast(*start_offsets):
        rows = [
            {"record_key": str(offset), "timestamp": utc_time(offset)}
            for offset in start_offsets
        ]
        forecast_df = volume.forecast_week(make_df(spark, rows, SUMMARY), START)
        return [row[2] for row in sorted(rows_of(forecast_df))]

    daily_offsets = [-day * 86_400 for day in range(1, 15)]
    assert (
        run_forecast(*daily_offsets, 0, 5_000)
        == run_forecast(*daily_offsets)
        == pytest.approx([1, *[0] * 23] * 7)
    )
    assert run_forecast(0) == [0] * 168


def test_forecast_uses_all_history_weighted_by_recency(spark):
    def forecast_first_hour(*weeks_ago):
        start_times = enumerate(utc_time(-weeks * 7 * 86_400) for weeks in weeks_ago)
        rows = [
            {"record_key": str(key), "timestamp": start} for key, start in start_times
        ]
        return min(rows_of(volume.forecast_week(make_df(spark, rows, SUMMARY), START)))[
            2
        ]

    assert (
        0
        < forecast_first_hour(60)
        < forecast_first_hour(60, 60)
        < forecast_first_hour(60, 9)
        < forecast_first_hour(60, 1)
    )


def test_feature_count_is_independent_of_intent_count(spark, scratch, monkeypatch):
    requested_sizes = []
    original_hashed = utterances._hashed
    monkeypatch.setattr(
        utterances,
        "_hashed",
        lambda size: requested_sizes.append(size) or original_hashed(64),
    )
    turns = ({"message": "a"}, {"intent": "a"})
    rows = [
        log_row(
            request_id=str(n), **{name: f"{text}{n}" for name, text in turn.items()}
        )
        for n in range(600)
        for turn in turns
    ]
    utterances.suggest_intents(scratch, parsed_logs(spark, rows), utc_time(1))
    assert requested_sizes == [utterances.HASHED_FEATURES]


@pytest.mark.parametrize("data_set", ["large", "odd"])
def test_escalation_probability_satisfies_markov_chain_equations(
    request, spark, data_set
):
    data_dir = request.getfixturevalue(data_set)
    transitions = defaultdict(list)
    for intents in query_journeys(data_dir).values():
        for intent, next_intent in pairwise([*intents, None]):
            transitions[intent].append(next_intent)
            if intent == ESCALATION_INTENT:
                break
    rows = rows_of(insights.escalation_probability(spark, data_dir))
    state_values = {None: (0, 0)} | {row[0]: row[2:] for row in rows}
    expected = [
        (
            intent,
            len(next_states),
            fmean(state_values[state][0] for state in next_states),
            1 + fmean(state_values[state][1] for state in next_states),
        )
        for intent, next_states in transitions.items()
        if intent != ESCALATION_INTENT
    ]
    expected.append((ESCALATION_INTENT, len(transitions[ESCALATION_INTENT]), 1.0, 0.0))
    assert_same_rows(rows, expected)


def test_markov_chain_iterative_solver_matches_direct_solver(spark, scratch):
    paths = [["a", "b", ESCALATION_INTENT, "c"], ["a", "a"], *[["a"]] * 20, ["b"]]
    logs_df = parsed_logs(
        spark,
        [
            log_row(session=str(n), intent=intent)
            for n, path in enumerate(paths)
            for intent in path
        ],
    )
    iterative_df = escalation_probability(scratch, logs_df, max_dense_intents=0)
    assert_same_rows(iterative_df, rows_of(escalation_probability(scratch, logs_df)))
