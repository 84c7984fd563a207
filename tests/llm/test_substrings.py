import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chatledger.llm import staging, substrings
from chatledger.llm.automaton import build_repeat_automaton
from chatledger.llm.substrings import remove_repeated_spans
from tests.llm.brute_force import word_ngrams, remove_duplicate_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
    split,
    words,
)

PASSAGE = st.lists(st.sampled_from("abc"), min_size=1, max_size=14)


@given(st.lists(st.tuples(PASSAGE, st.integers(1, 2)), min_size=1, max_size=4), PASSAGE)
def test_matching_statistics_return_longest_repeated_ngram_lengths(reference, query):
    query = [*query, "unknown", *query]
    ngram_counts = Counter(
        ngram
        for passage, copies in reference
        for n in range(1, 15)
        for ngram in word_ngrams(passage, n) * copies
    )
    expected = [
        max(
            (
                n
                for n in range(1, end + 1)
                if ngram_counts[tuple(query[end - n : end])] > 1
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    automaton = build_repeat_automaton(
        (" ".join(passage).encode(), n) for passage, n in reference
    )
    assert (
        automaton.matching_statistics([" ".join(query).encode()]).tolist() == expected
    )


def assert_matches_brute_force(spark, texts, min_span_words):
    rows = sorted(
        remove_repeated_spans(make_documents_df(spark, texts), min_span_words).collect()
    )
    expected = remove_duplicate_spans(texts, min_span_words)
    assert [split(row.text) for row in rows] == expected
    assert [row.n_removed for row in rows] == [
        len(split(text)) - len(remaining_words)
        for text, remaining_words in zip(texts, expected)
    ]
    return rows


def test_removes_only_repeated_spans_of_at_least_35_words(spark):
    threshold_span = words(1, 35)
    short_span = words(2, 34)
    long_span = words(3, 30_000)
    texts = [
        "é\t" + " ".join(threshold_span) + "\n\nend",
        "\n".join(["other", *threshold_span]),
        " ".join(["a", *short_span, "b"]),
        " ".join(["c", *short_span, "d"]),
        " ".join([*words(4, 40), "within", *words(4, 40)]),
        " ".join(["same"] * 36),
        " ".join(["once"] * 35),
        " ".join(long_span),
        " ".join(long_span[10_000:25_000]),
        *EDGE_CASE_TEXTS,
    ]
    rows = assert_matches_brute_force(spark, texts, 35)
    assert [row.n_removed for row in rows[:9]] == [
        35,
        35,
        0,
        0,
        80,
        36,
        0,
        15_000,
        15_000,
    ]
    assert rows[0].text == "é\t\n\nend"
    assert [tuple(span) for span in rows[0].removed_spans] == [
        (1, 36, 3, 3 + len(" ".join(threshold_span)))
    ]
    assert [span[:2] for span in rows[7].removed_spans] == [(10_000, 25_000)]
    assert [row.text for row in rows[9:]] == EDGE_CASE_TEXTS


@pytest.mark.parametrize("broadcast_bytes", [staging.BROADCAST_BYTES, -1])
def test_matches_brute_force_with_skewed_anchors_and_many_shards(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 500)
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 1000)
    rng, boilerplate = random.Random(0), words(-1, 20)
    texts = [
        " ".join(words(seed, rng.randrange(60), vocabulary=3)) for seed in range(150)
    ]
    texts += [
        " ".join([*words(seed, 5, 4), *boilerplate[: rng.randrange(21)]])
        for seed in range(150)
    ]
    assert_matches_brute_force(spark, texts + texts[:10] + texts[-1:] * 100, 9)


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    duplicate_text = " ".join(words(1, 50))
    unique_text = " ".join(words(2, 50))
    docs_df = make_documents_df(
        spark, [duplicate_text, duplicate_text, unique_text, None], ids=[7, 7, 7, None]
    )
    rows = remove_repeated_spans(
        add_conflicting_columns(docs_df, "n_removed")
    ).collect()
    actual = Counter((row.doc_id, row.text, row.n_removed) for row in rows)
    assert actual == {(7, "", 50): 2, (7, unique_text, 0): 1, (None, None, 0): 1}
    assert conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
