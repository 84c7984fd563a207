"""Vectorized word splitting and hashing for Arrow text arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 19
# Per-row overhead added when sizing slices, to limit the row count when texts are short.
_ROW_BYTES = 1024
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordOffsets:
    """Word offsets into `data`, the shared byte buffer of an array of texts.

    Text `i` starts at byte `bounds[i]` and contains words `offsets[i]:offsets[i + 1]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = get_utf8_buffers(texts)
        is_text_boundary = np.zeros(len(self.data) + 1, bool)
        is_text_boundary[self.bounds] = True
        is_word_byte = np.concatenate(([False], ~is_space(self.data), [False]))
        prev_is_word = is_word_byte[:-1]
        next_is_word = is_word_byte[1:]
        self.starts = np.flatnonzero(next_is_word & (is_text_boundary | ~prev_is_word))
        self.ends = np.flatnonzero(prev_is_word & (is_text_boundary | ~next_is_word))
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Short words are hashed in vectorized 8-byte steps."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunk + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word in pending.tolist():
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of `texts`, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values in O(log width) overlapping steps."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` consecutive words."""
    return rolling_reduce(
        hashes, width, lambda left, right: mix64(left * GOLDEN_RATIO_64 + right)
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs `(i, j)` with `j < counts[i]`, in order, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(counts) - counts)[parent_indices],
    )


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Group `values` into consecutive lists whose lengths are given by `counts`."""
    offsets = np.concatenate(([0], np.cumsum(counts)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def apply_in_slices(
    compute: Callable, texts: pa.Array, size: int = SLICE_BYTES
) -> pa.Array:
    """Apply `compute` to about `size` bytes of whole texts at a time, to bound memory usage."""
    return pa.concat_arrays(
        [compute(texts[start:end]) for start, end in _cuts(texts, size)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose `text` column holds about `size` bytes."""
    for batch in batches:
        for start, end in _cuts(batch["text"], size):
            yield batch.slice(start, end - start)


def _cuts(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    return pairwise(
        [
            0,
            *(np.flatnonzero(np.diff(cumulative_bytes // size)) + 1).tolist(),
            len(texts),
        ]
    )
