from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatledger.llm import packing
from chatledger.llm.configurations import (
    LEARNING_RATES,
    plan_packing,
    round_usage,
    solve_relaxation,
)
from chatledger.llm.packing import assemble_sequences, tokenize_and_split, pack
from chatledger.llm.queries import WORD_TOKENIZER_FILE
from chatledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.brute_force import assert_contiguous_packing, best_fit_decreasing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)


@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_plan_packs_all_pieces_within_one_sequence_of_best_fit(case):
    capacity, lengths = case
    plan = plan_packing(Counter(lengths), capacity)
    packed_counts = Counter()
    for configuration, copies in plan.copies.items():
        assert sum(length * count for length, count in configuration) <= capacity
        packed_counts.update(
            {length: count * copies for length, count in configuration}
        )
    assert packed_counts == Counter(lengths)
    assert (
        plan.lower_bound <= plan.sequences <= best_fit_decreasing(lengths, capacity) + 1
    )


def test_lp_plan_outperforms_best_fit_decreasing():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert best_fit_decreasing(list(Counter(histogram).elements()), 1000) == 1100
    assert plan_packing(histogram, 1000).sequences == 900
    scaled_histogram = {length: count * 10**7 for length, count in histogram.items()}
    assert plan_packing(scaled_histogram, 1000).sequences == 9 * 10**9


def test_rounded_lp_relaxation_is_close_to_lower_bound():
    lengths = np.random.default_rng(0).lognormal(5, 1, 300_000).astype(int) % 1024 + 1
    demand = np.bincount(lengths, minlength=1025)
    usage, dual_bound = solve_relaxation(demand, LEARNING_RATES[0])
    num_sequences = sum(round_usage(usage, demand).values())
    assert sum(map(int, usage.values())) > 0.8 * num_sequences
    assert dual_bound <= num_sequences <= 1.002 * lengths.sum() / 1024


def test_document_tokens_round_trip_through_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "LANE_TOKENS", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *[generate_text(1, 5)] * 90,
    ]
    texts += [generate_text(seed, seed % 30) for seed in range(150)]
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    packed_df = pack(
        tokenize_and_split(
            add_conflicting_columns(make_documents_df(spark, texts), "length"),
            tokenizer_path,
            64,
        ),
        64,
    )
    pieces = sorted(packed_df.collect())
    sequences = dict(row[:2] for row in assemble_sequences(packed_df).collect())

    tokens_by_doc = [[] for _ in texts]
    for piece in pieces:
        assert piece.start == 64 * piece.piece == len(tokens_by_doc[piece.doc_id])
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    encode = Tokenizer.from_file(tokenizer_path).encode
    assert tokens_by_doc == [
        [*encode(text or "", add_special_tokens=False).ids, 1] for text in texts
    ]
    assert assert_contiguous_packing(pieces, 64) <= best_fit_decreasing(
        [row.length for row in pieces], 64
    )


def test_handles_null_ids_duplicate_rows_and_invalid_lengths(spark):
    docs_df = make_documents_df(spark, ["a b", "a b", None], ids=[None, None, None])
    pieces = pack(
        tokenize_and_split(docs_df, resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    ).collect()
    assert sorted(piece.length for piece in pieces) == [1, 3, 3]
    assert assert_contiguous_packing(pieces, 4096) == 1

    lengths_df = spark.createDataFrame([(None,), (0,), (11,), (10,)], "length int")
    rows = pack(add_conflicting_columns(lengths_df, "offset", "piece"), 10).collect()
    assert {row.length: row.offset for row in rows} == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }
    assert conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            tokenize_and_split(
                make_documents_df(spark, []),
                resolve_tokenizer_path(WORD_TOKENIZER_FILE),
            )
        ).collect()
        == []
    )
