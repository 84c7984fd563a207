"""Shared tokenization utilities: tokenizer file loading and a cache for repeated words."""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chatledger.llm.words import is_space, get_utf8_buffers

CACHE_MAX_BYTES = 48 << 20
# Large enough that most words repeat within a slice.
TOKENIZING_SLICE_BYTES = 4 << 20

_PROBE_TEXT = "It's  a probe:\n\n\tone, two \n 345 café.\r\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_definition(path: str) -> str:
    """Read a `tokenizers` definition, checking on a probe text that no token crosses a word end."""
    definition = json.loads(Path(path).read_text("utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    definition_json = json.dumps(definition)
    encode = Tokenizer.from_str(definition_json).encode
    chunks = split_chunks(pa.array([_PROBE_TEXT])).values.to_pylist()
    chunked_ids = [
        token_id
        for chunk in chunks
        for token_id in encode(chunk, add_special_tokens=False).ids
    ]
    if chunked_ids != encode(_PROBE_TEXT, add_special_tokens=False).ids:
        raise ValueError(f"the tokens of {path} reach across the ends of words")
    return definition_json


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with parallelism disabled by default, since a Spark task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(definition)


class WorkerSingleton:
    """An object that each Python worker builds once, from broadcast data of bounded size."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], data: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return the instance, cached in the broadcast value that workers reuse across tasks."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]


class MemoizedFunction:
    """A string-to-list function applied to arrays, with results cached per distinct string.

    When the cache exceeds `budget` bytes, the least frequently used half is evicted. Eviction
    affects performance but not results.
    """

    def __init__(
        self,
        compute: Callable[[list], pa.ListArray],
        budget: int = CACHE_MAX_BYTES,
        key_type: pa.DataType = pa.string(),
    ) -> None:
        self._compute, self._budget = compute, budget
        self._keys = pa.array([], key_type)
        self._values = compute([])
        self._uses = np.zeros(0, np.int32)

    def joined(self, groups: pa.ListArray) -> pa.ListArray:
        """Apply the function to each string and concatenate the results within each group."""
        encoded = groups.flatten().dictionary_encode()
        results = self._recall(encoded.dictionary).take(encoded.indices)
        group_offsets = groups.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            results.offsets.take(group_offsets - group_offsets[0]), results.values
        )

    def _recall(self, distinct_keys: pa.Array) -> pa.ListArray:
        request_indices = (
            pc.index_in(self._keys, value_set=distinct_keys).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(distinct_keys), -1)
        cache_indices[request_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))

        missing_keys = distinct_keys.take(misses)
        self._values = pa.concat_arrays(
            [self._values, self._compute(missing_keys.to_pylist())]
        )
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        self._uses = np.concatenate((self._uses, np.zeros(len(misses), np.int32)))
        self._uses[cache_indices] += 1
        results = self._values.take(cache_indices)
        while self._keys.nbytes + self._values.nbytes > self._budget:
            retained_indices = np.argsort(self._uses, kind="stable")[
                (len(self._uses) + 1) // 2 :
            ]
            self._keys, self._values = self._keys.take(
                retained_indices
            ), self._values.take(retained_indices)
            self._uses = self._uses[retained_indices]
        return results


def split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text losslessly wherever ASCII whitespace follows a non-whitespace character."""
    data, bounds = get_utf8_buffers(texts)
    space_mask = is_space(data)
    candidates = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    # Non-ASCII whitespace always starts with byte C2, E1, E2 or E3. Skipping a split is harmless.
    second_last = data[np.maximum(candidates - 2, 0)]
    third_last = data[np.maximum(candidates - 3, 0)]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        candidates[(second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))]
    ] = True
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(offsets, bounds), pa.int32()), chunks
    )
