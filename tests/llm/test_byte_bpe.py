import random
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from chatledger.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBPEEncoder,
    decode,
    encode,
    read_ranks,
)
from chatledger.llm.queries import BYTE_RANKS_FILE
from chatledger.llm.rank_queue import RankQueue, merge_bytes
from chatledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))


@given(st.lists(st.tuples(st.integers(0, 999), st.integers(0, 5))))
def test_rank_queue_drains_in_sorted_order(entries):
    queue = RankQueue(1000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", min_size=1),
)
def test_merge_bytes_matches_tiktoken_for_any_rank_order(tokens, text):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): 256 + rank for rank, token in enumerate(tokens)}
    merged = merge_bytes(text.encode(), ranks, RankQueue(len(ranks)))
    assert merged == make_tiktoken_encoding(ranks).encode_ordinary(text)


def test_pretokenization_matches_tiktoken_across_unicode_categories(ranks):
    rng = random.Random(0)
    assigned_chars = [
        chr(n) for n in range(0x3100) if unicodedata.category(chr(n)) != "Cn"
    ]
    whitespace = [char for char in assigned_chars if char.isspace()]
    texts = [f"a{char}  {char}1 {char}\n!" for char in assigned_chars]
    texts += [
        "".join(rng.choices([*whitespace, *"    \n\na1.'sé—"], k=12))
        for _ in range(5000)
    ]
    expected = list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert ByteBPEEncoder(ranks)(pa.array(texts)).to_pylist() == expected


def test_encode_matches_tiktoken_and_round_trips(spark, ranks):
    long_word = "".join(random.Random(0).choices("aeilnrst", k=60_000))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_word, "a" * 60_001]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, ids=[None] * len(texts)), "ids", "decoded"
    )
    rows = decode(encode(docs, ranks), ranks).collect()
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert [row.ids for row in rows] == [reference_encode(text or "") for text in texts]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert conflicting_columns_preserved(rows)
    assert decode(encode(docs.limit(0), ranks), ranks).collect() == []


def test_decode_handles_unknown_ids_and_partial_utf8(spark, ranks):
    ids = [([ranks[b"a"], -1, None, 10**6],), ([ranks[b"\xc3"]],), (None,)]
    rows = decode(spark.createDataFrame(ids, "ids array<int>"), ranks).collect()
    assert [row.decoded for row in rows] == [
        "a\ufffd\ufffd\ufffd".encode(),
        b"\xc3",
        None,
    ]
