"""Byte-level BPE encoding and decoding of a text column, using a merge ranks file.

Neither operation shuffles. Only the vocabulary is broadcast, and each worker caches merge results
so a pre-token is merged only once while it stays in the cache.
"""

import base64
import json
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf, from_json, get, lit, transform

from chatledger.llm.rank_queue import RankQueue, merge_bytes
from chatledger.llm.staging import sanitize_text
from chatledger.llm.tokenizing import (
    TOKENIZING_SLICE_BYTES,
    MemoizedFunction,
    WorkerSingleton,
    split_chunks,
)
from chatledger.llm.words import apply_in_slices

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a ranks file with one base64-encoded token and its rank (the token ID) per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def encode(
    docs: DataFrame, ranks: Ranks, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add an array column of token IDs for each text. Special tokens are treated as plain text.

    Null or empty text yields an empty array. Pairs of equal rank merge leftmost first. Runtime is
    roughly linear in pre-token length. Every row, including duplicates, is encoded in full.
    """
    encoder = WorkerSingleton(docs.sparkSession, ByteBPEEncoder, ranks)

    @arrow_udf("array<int>")
    def byte_bpe_ids(texts: pa.Array) -> pa.Array:
        return apply_in_slices(encoder.get(), texts, TOKENIZING_SLICE_BYTES)

    return docs.withColumn(output_col, byte_bpe_ids(sanitize_text(text_col)))


def decode(
    docs: DataFrame, ranks: Ranks, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode token IDs into a binary column, since a token sequence may not be valid UTF-8.

    A null array decodes to null. Null or out-of-vocabulary IDs decode to U+FFFD.
    """
    tokens: list[str | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    vocabulary = from_json(lit(json.dumps(tokens)), "array<binary>").cast(
        "array<string>"
    )
    decoded_tokens = transform(ids_col, lambda token_id: get(vocabulary, token_id))
    return docs.withColumn(
        output_col, array_join(decoded_tokens, "", "\ufffd").cast("binary")
    )


class ByteBPEEncoder:
    """Encodes an array of texts as an array of token ID lists."""

    def __init__(self, ranks: Ranks) -> None:
        self._ranks = ranks
        self._size = max(ranks.values()) + 1
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._pre_tokens = MemoizedFunction(self._merge)
        self._chunks = MemoizedFunction(self._split_and_merge)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self._chunks.joined(split_chunks(texts))

    def _split_and_merge(self, chunks: list[str]) -> pa.ListArray:
        return self._pre_tokens.joined(
            pa.array(map(self._split, chunks), pa.list_(pa.string()))
        )

    def _merge(self, pre_tokens: list[str]) -> pa.ListArray:
        queue = RankQueue(self._size)
        token_ids = (
            merge_bytes(pre_token.encode(), self._ranks, queue)
            for pre_token in pre_tokens
        )
        return pa.array(token_ids, pa.list_(pa.int32()))
