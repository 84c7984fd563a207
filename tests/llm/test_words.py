import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from chatledger.llm.tokenizing import MemoizedFunction, split_chunks
from chatledger.llm.words import WordOffsets, apply_in_slices, rolling_reduce

TEXTS = st.lists(st.text("ab é\t\n\x00\x1c\u00a0", max_size=60), max_size=6)


@given(TEXTS)
def test_word_offsets_match_split_and_hashes_uniquely_identify_words(texts):
    texts = [*texts, "x" * 40, "x" * 39 + "y"]
    offsets = WordOffsets(pa.array(["skipped", *texts])[1:])
    actual = [
        offsets.data[start:end].tobytes()
        for start, end in zip(offsets.starts, offsets.ends)
    ]
    assert actual == [word for text in texts for word in text.encode().split()]
    assert offsets.counts.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len(set(actual))
        == len(set(offsets.hashes()))
        == len(set(zip(actual, offsets.hashes())))
    )


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_rolling_reduce_computes_sliding_window_minimum(values, window_size):
    expected = [
        min(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert (
        rolling_reduce(np.array(values), window_size, np.minimum).tolist() == expected
    )


@given(TEXTS)
def test_chunking_in_slices_is_lossless(texts):
    chunks = apply_in_slices(split_chunks, pa.array(texts, pa.string()), size=2000)
    assert ["".join(text_chunks) for text_chunks in chunks.to_pylist()] == texts


def test_memoized_function_caches_results_and_is_correct_after_eviction():
    computed_keys = []

    def encode_keys(keys):
        computed_keys.extend(keys)
        return pa.array([list(key.encode()) for key in keys], pa.list_(pa.int32()))

    groups = pa.array([["ab", "c", "ab"], [], ["c"]])
    expected = [[97, 98, 99, 97, 98], [], [99]]
    default_cache = MemoizedFunction(encode_keys)
    small_cache = MemoizedFunction(encode_keys, budget=20)
    assert (
        default_cache.joined(groups).to_pylist()
        == default_cache.joined(groups).to_pylist()
        == expected
    )
    assert computed_keys == ["ab", "c"]
    assert (
        small_cache.joined(groups).to_pylist()
        == small_cache.joined(groups).to_pylist()
        == expected
    )
