"""Split texts into pre-tokens with as few tokenizer calls as possible.

A corpus has an unbounded vocabulary but few word *shapes*: a word and its punctuation, with each
run of lowercase ASCII letters replaced by a placeholder. If a tokenizer treats all such runs the
same, its output is cached as a template per shape and filled in with each word's letters.
"""

import json
import re
from string import ascii_lowercase

import numpy as np
import pyarrow as pa

from chatledger.llm.tokenizing import MemoizedFunction, load_tokenizer, split_chunks
from chatledger.llm.words import get_utf8_buffers

# Placeholder for a run of letters; this byte never occurs in valid UTF-8.
_RUN_PLACEHOLDER = 0xFF
# Splitting near these bytes may depend on the specific letters: the apostrophe, and the lead bytes
# of all non-ASCII characters other than Latin letters, including combining marks.
_CONTEXT_SENSITIVE_BYTES = [ord("'"), 0xC2, *range(0xCA, 0x100)]
_PROBE_TEXT = f"a, An {ascii_lowercase}. x1yz éte (camelCase)\nb"
# Tokenizer steps that depend only on character classes, unless their pattern has literal letters.
_CHAR_CLASS_STEPS = frozenset(
    """ByteLevel Digits Lowercase NFC NFD NFKC NFKD Punctuation Replace Sequence Split Whitespace
    WhitespaceSplit""".split()
)
_CLASS_OR_CONTRACTION = re.compile(r"\\p\{[LMNP]\}|\\[sSdrn]|'[a-z]+")


class PreTokenizer:
    """Apply the tokenizer steps that precede the model: added tokens, normalisation and splitting."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = load_tokenizer(tokenizer_json)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            token.single_word or token.lstrip or token.rstrip for token in added_tokens
        ):
            raise ValueError(
                "added tokens that depend on their surroundings are not supported"
            )
        if tokenizer.normalizer is not None and any(
            token.normalized for token in added_tokens
        ):
            raise ValueError(
                "added tokens that match normalised text are not supported"
            )
        self._added = {token.content for token in added_tokens}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split
        self._normalize = getattr(tokenizer.normalizer, "normalize_str", str)
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._tokenize = tokenizer.model.tokenize
        self._telling = np.zeros(0x100, bool)
        self._telling[
            [*_CONTEXT_SENSITIVE_BYTES, *(token.encode()[0] for token in self._added)]
        ] = True
        self._templates = MemoizedFunction(
            lambda shapes: pa.array(map(self._template, shapes), pa.list_(pa.binary())),
            key_type=pa.binary(),
        )
        config = json.loads(tokenizer_json)
        is_invariant = _is_letter_invariant(
            [config["normalizer"], config["pre_tokenizer"]]
        )
        self.goes_by_shape = is_invariant and self._keeps_runs_whole()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks = split_chunks(texts)
        data, offsets = get_utf8_buffers(chunks.values)
        letter_mask = (data >= ord("a")) & (data <= ord("z")) & self.goes_by_shape
        sensitive_chunks = (
            np.searchsorted(offsets, np.flatnonzero(self._telling[data]), "right") - 1
        )
        letter_mask &= np.repeat(
            np.bincount(sensitive_chunks, minlength=len(offsets) - 1) == 0,
            np.diff(offsets),
        )
        shapes, run_lengths = _collapse_letter_runs(data, offsets, letter_mask)
        templates = self._templates.joined(
            pa.ListArray.from_arrays(chunks.offsets, shapes)
        )
        pre_tokens = _restore_letter_runs(
            templates.values, data[letter_mask], run_lengths
        )
        return pa.ListArray.from_arrays(templates.offsets, pre_tokens)

    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens the model produces for a pre-token."""
        return 1 if pre_token in self._added else len(self._tokenize(pre_token))

    def _split(self, chunk: str) -> list[str]:
        pre_tokens = []
        for part in self._around_added(chunk):
            if part in self._added:
                pre_tokens.append(part)
            elif part:
                pre_tokens += [
                    token for token, _ in self._pre_tokenize(self._normalize(part))
                ]
        return pre_tokens

    def _template(self, shape: bytes) -> list[bytes]:
        """Pre-tokenize a shape, locating its placeholders by comparing two letter substitutions."""
        if _RUN_PLACEHOLDER not in shape:
            return [token.encode() for token in self._split(shape.decode())]
        tokens_a, tokens_b = (
            self._template(shape.replace(bytes([_RUN_PLACEHOLDER]), run))
            for run in (b"a", b"b")
        )
        return [
            bytes(a if a == b else _RUN_PLACEHOLDER for a, b in zip(*pair))
            for pair in zip(tokens_a, tokens_b)
        ]

    def _keeps_runs_whole(self) -> bool:
        """Check that the probe text splits the same way with each run collapsed to one letter."""

        def collapse_runs(text: str) -> str:
            return re.sub("[a-z]+", "a", text)

        original = self._split(_PROBE_TEXT)
        collapsed = self._split(collapse_runs(_PROBE_TEXT))
        return [*map(collapse_runs, original)] == [*map(collapse_runs, collapsed)]


def _collapse_letter_runs(
    data: np.ndarray, offsets: np.ndarray, letter_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace each masked run with `_RUN_PLACEHOLDER` and return the shapes and run lengths."""
    continues_run = np.concatenate(([False], letter_mask)) & np.concatenate(
        (letter_mask, [False])
    )
    continues_run[offsets] = False
    is_boundary = np.zeros(len(continues_run), bool)
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(~continues_run)
    shapes = data[segment_offsets[:-1]]
    run_indices = np.flatnonzero(letter_mask[segment_offsets[:-1]])
    shapes[run_indices] = _RUN_PLACEHOLDER
    return (
        _array_from_buffers(
            pa.binary(), shapes, np.flatnonzero(is_boundary[segment_offsets])
        ),
        np.diff(segment_offsets)[run_indices],
    )


def _restore_letter_runs(
    templates: pa.Array, letters: np.ndarray, run_lengths: np.ndarray
) -> pa.Array:
    """Replace each `_RUN_PLACEHOLDER` in the templates with the next run of `letters`."""
    data, offsets = get_utf8_buffers(templates)
    widths = np.ones(len(data), np.int64)
    widths[data == _RUN_PLACEHOLDER] = run_lengths
    restored = np.repeat(data, widths)
    restored[restored == _RUN_PLACEHOLDER] = letters
    return _array_from_buffers(
        pa.string(), restored, np.concatenate(([0], np.cumsum(widths)))[offsets]
    )


def _array_from_buffers(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _is_letter_invariant(step: object) -> bool:
    """Check that a step and its nested steps treat all runs of lowercase letters the same."""
    if isinstance(step, list):
        return all(map(_is_letter_invariant, step))
    if not isinstance(step, dict):
        return True
    pattern = _CLASS_OR_CONTRACTION.sub(
        "", step.get("Regex") or step.get("String") or ""
    )
    if re.search(r"[\w{\\.-]", pattern) or step.get("content", " ").strip():
        return False
    return step.get("type", "Split") in _CHAR_CLASS_STEPS and _is_letter_invariant(
        [*step.values()]
    )
