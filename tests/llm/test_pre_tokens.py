from functools import cache
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from chatledger.llm.pre_tokens import PreTokenizer
from chatledger.llm.queries import WORD_TOKENIZER_FILE
from chatledger.llm.tokenizing import read_tokenizer_definition, resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *"aestAST '\n.,%1éßİΣ日\u0301\u0308\u00a0",
    "ll",
    "%s",
    ascii_lowercase,
    "<|endoftext|>",
]


@cache
def loaded(name):
    definition = read_tokenizer_definition(resolve_tokenizer_path(name))
    return PreTokenizer(definition), Tokenizer.from_str(definition)


def count(pre_tokenizer, text):
    return sum(
        map(pre_tokenizer.pieces, pre_tokenizer(pa.array([text])).flatten().to_pylist())
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text())
def test_shape_based_splitting_matches_reference_token_count(name, text):
    pre_tokenizer, tokenizer = loaded(name)
    assert pre_tokenizer.goes_by_shape
    assert count(pre_tokenizer, text) == len(
        tokenizer.encode(text, add_special_tokens=False)
    )


def test_pre_tokens_do_not_cross_row_boundaries():
    pre_tokenizer, _ = loaded(WORD_TOKENIZER_FILE)
    texts = pa.array(["unused", "ab", "", "cd Ef,", " ", "it's", "g"])[1:]
    expected = [["ab"], [], ["cd", "ef", ","], [], ["it", "'s"], ["g"]]
    assert pre_tokenizer(texts).to_pylist() == expected
    assert pre_tokenizer(texts[:0]).to_pylist() == []


@pytest.mark.parametrize(
    ("part", "step"),
    [
        ("normalizer", normalizers.Replace("ou", "o")),
        (
            "pre_tokenizer",
            pre_tokenizers.Split(Regex(r"\p{L}{1,30}"), "removed", invert=True),
        ),
        (
            "pre_tokenizer",
            pre_tokenizers.Split(Regex(r"\p{L}"), "removed", invert=True),
        ),
    ],
)
def test_letter_sensitive_tokenizer_disables_shape_based_splitting(part, step):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    setattr(tokenizer, part, step)
    pre_tokenizer = PreTokenizer(tokenizer.to_str())
    text = f"our colour {'together' * 9}"
    assert not pre_tokenizer.goes_by_shape
    assert count(pre_tokenizer, text) == len(
        tokenizer.encode(text, add_special_tokens=False)
    )
