"""Compare iterative operators with brute-force results on inputs that need many iterations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from chatledger.operators.components import connected_components
from chatledger.operators.sequences import mine_frequent_sequences
from chatledger.reports.flow import top_intent_paths
from chatledger.schemas import COUNT, TEXT, build_schema
from tests.compare import assert_same_rows, rows_of
from tests.made_up import make_df, log_row, parsed_logs


def test_connected_components_handles_long_chain_star_and_isolated_node(spark, scratch):
    nodes = [f"n{i}" for i in range(200)]
    random.Random(0).shuffle(nodes)
    chain, (hub, *spokes) = nodes[:120], nodes[120:]
    edges = [
        *pairwise(chain),
        *((hub, spoke) for spoke in spokes * 2),
        ("loner", "loner"),
    ]
    components = [chain, [hub, *spokes]]
    expected = [
        (node, min(component))
        for component in components
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        connected_components(
            scratch, make_df(spark, edges, build_schema(a=TEXT, b=TEXT))
        ),
        expected,
    )


@pytest.mark.parametrize("chunk_length", [2, 256])
def test_frequent_sequences_are_independent_of_chunk_length(
    spark, scratch, chunk_length
):
    rng = random.Random(0)
    sequences = [rng.choices("aabbcd", k=rng.randint(1, 9)) for _ in range(40)]
    support = Counter(
        pattern
        for items in sequences
        for length in range(1, len(items) + 1)
        for pattern in set(combinations(items, length))
    )
    steps_df = make_df(
        spark,
        [
            (str(sequence_id), position, item)
            for sequence_id, items in enumerate(sequences)
            for position, item in enumerate(items, start=1)
        ],
        build_schema(sequence=TEXT, position=COUNT, item=TEXT),
    )
    actual = rows_of(mine_frequent_sequences(scratch, steps_df, 4, chunk_length))
    assert_same_rows(
        [(tuple(pattern), count) for pattern, count in actual],
        [(pattern, count) for pattern, count in support.items() if count >= 4],
    )


def test_top_intent_paths_ranks_long_paths_shared_by_multiple_sessions(spark, scratch):
    paths = ["abcab", "abbcab", "abaca", "acaba", "abcabc", "ab", "aab"]
    logs_df = parsed_logs(
        spark,
        [
            log_row(turn * 40, session=str(session_id), intent=intent)
            for session_id, path in enumerate(paths)
            for turn, intent in enumerate(path)
        ],
    )
    assert_same_rows(
        top_intent_paths(scratch, logs_df),
        [(1, "a > b", 2, None), (2, "a > b > c > a > b", 2, None)],
    )
