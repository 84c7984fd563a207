"""Count tokens without materializing token ids.

A tokenizer encodes each pre-token independently, so a document's token count is the sum of
frequency times piece count over its distinct pre-tokens. Piece counts are computed once for the
whole corpus and joined to the frequencies. The most frequent pre-tokens (the head) would be hot
keys and make up most rows, so they use a map-side broadcast join. Only the long tail is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from chatledger.llm.pre_tokens import PreTokenizer
from chatledger.llm.staging import sanitize_text, workspace
from chatledger.llm.tokenizing import (
    TOKENIZING_SLICE_BYTES,
    WorkerSingleton,
    read_tokenizer_definition,
)
from chatledger.llm.words import to_list_array, slice_batches
from chatledger.runtime import Scratch

# Limits for the broadcast part of the vocabulary: number of pre-tokens, and bytes per pre-token.
HEAD_ENTRIES = 1 << 19
HEAD_ENTRY_BYTES = 48


def count_tokens(
    docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, using a `tokenizers` model.

    No special tokens, truncation or padding are applied; a special token already in the text counts
    as one token. Null and empty texts count as zero. Rows with null or duplicate ids are counted
    separately, regardless of length. Other columns are ignored.
    """
    spark = docs.sparkSession
    splitter = WorkerSingleton(
        spark, PreTokenizer, read_tokenizer_definition(tokenizer_path)
    )
    texts = docs.select(col(doc_id).alias("doc_id"), sanitize_text(text).alias("text"))
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, head_tokens long, "
        "tail array<struct<pre_token string, frequency long>>"
    )

    @arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(map(splitter.get().pieces, pre_tokens.to_pylist()), pa.int64())

    with workspace(spark) as scratch:
        vocabulary = scratch.keep(
            texts.select("text")
            .mapInArrow(
                partial(_count_pre_tokens, splitter),
                "pre_token string, occurrences long",
            )
            .groupBy("pre_token")
            .agg(F.sum("occurrences").alias("occurrences"))
            .withColumn("pieces", count_pieces("pre_token"))
        )
        head = spark.sparkContext.broadcast(_head(vocabulary))
        partial_counts = texts.mapInArrow(
            partial(_compute_per_doc_frequencies, splitter, head), schema
        )
        partial_counts = scratch.keep(
            partial_counts.withColumn("row", monotonically_increasing_id())
        )
        tail_counts = scratch.keep(
            partial_counts.select("row", inline("tail"))
            .join(vocabulary, "pre_token")
            .groupBy("row")
            .agg(F.sum(col("frequency") * col("pieces")).alias("tail_tokens"))
        )
        n_tokens = col("head_tokens") + coalesce("tail_tokens", lit(0))
        counts = partial_counts.join(tail_counts, "row", "left")
        return Scratch(spark).keep(
            counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))
        )


def _head(vocabulary: DataFrame) -> pa.Table:
    """Select the most frequent short pre-tokens, in whole frequency buckets up to `HEAD_ENTRIES`."""
    short_pre_tokens = vocabulary.filter(octet_length("pre_token") <= HEAD_ENTRY_BYTES)
    bucketed = short_pre_tokens.withColumn("band", floor(4 * log2("occurrences")))
    selected_buckets, n_entries = [], 0
    for bucket, count in sorted(
        bucketed.groupBy("band").count().collect(), reverse=True
    ):
        n_entries += count
        if n_entries <= HEAD_ENTRIES:
            selected_buckets.append(bucket)
    return (
        bucketed.filter(col("band").isin(selected_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_pre_tokens(
    splitter: WorkerSingleton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, TOKENIZING_SLICE_BYTES):
        counts = pc.value_counts(splitter.get()(batch["text"]).flatten())
        yield pa.record_batch(counts.flatten(), ["pre_token", "occurrences"])


def _compute_per_doc_frequencies(
    splitter: WorkerSingleton, head: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token total for head pre-tokens and its tail pre-token frequencies."""
    for batch in slice_batches(batches, TOKENIZING_SLICE_BYTES):
        pre_tokens = splitter.get()(batch["text"])
        encoded = pre_tokens.flatten().dictionary_encode()
        parent_indices = pc.list_parent_indices(pre_tokens).to_numpy()
        pairs, frequency = np.unique(
            parent_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        row, code = pairs >> 32, pairs & 0xFFFFFFFF

        head_indices = pc.index_in(
            encoded.dictionary, value_set=head.value["pre_token"]
        )
        piece_counts = (
            head.value["pieces"].take(head_indices).fill_null(-1).to_numpy()[code]
        )
        is_tail = piece_counts < 0
        head_tokens = np.bincount(
            row, frequency * np.maximum(piece_counts, 0), len(batch)
        )
        tail = pa.StructArray.from_arrays(
            [encoded.dictionary.take(code[is_tail]), frequency[is_tail]],
            ["pre_token", "frequency"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "head_tokens": head_tokens.astype(np.int64),
                "tail": to_list_array(
                    np.bincount(row[is_tail], minlength=len(batch)), tail
                ),
            }
        )
