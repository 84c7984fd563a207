from collections import Counter

import pytest
from tokenizers import Tokenizer

from chatledger.llm import token_counts
from chatledger.llm.queries import WORD_TOKENIZER_FILE
from chatledger.llm.token_counts import count_tokens
from chatledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)


@pytest.mark.parametrize(
    ("name", "head_entries"),
    [
        (WORD_TOKENIZER_FILE, token_counts.HEAD_ENTRIES),
        (WORD_TOKENIZER_FILE, 0),
        ("byte_bpe_50k.json", 300),
    ],
)
def test_token_counts_are_exact_regardless_of_broadcast_size(
    spark, monkeypatch, name, head_entries
):
    monkeypatch.setattr(token_counts, "HEAD_ENTRIES", head_entries)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *(generate_text(seed, seed) for seed in range(50)),
    ]
    ids = [None if i % 3 == 0 else i % len(EDGE_CASE_TEXTS) for i in range(len(texts))]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in zip(ids, (text or "" for text in texts))
    )
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, ids), "n_tokens", "tail"
    )
    assert (
        Counter(
            map(tuple, count_tokens(docs_df, resolve_tokenizer_path(name)).collect())
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER_FILE)
        ).collect()
        == []
    )
