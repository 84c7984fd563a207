"""Bin packing of documents into training sequences, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram alone,
which has at most one entry per token of capacity. Spark then numbers the pieces of each length and
range-joins them to their slots in the plan.
"""

import logging
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chatledger.llm.configurations import PackingPlan, plan_packing
from chatledger.llm.staging import materialize_lookup, sanitize_text
from chatledger.llm.tokenizing import (
    TOKENIZING_SLICE_BYTES,
    MemoizedFunction,
    WorkerSingleton,
    load_tokenizer,
    read_tokenizer_definition,
    split_chunks,
)
from chatledger.llm.words import expand_counts, slice_batches
from chatledger.runtime import Scratch

log = logging.getLogger(__name__)

CAPACITY = 4096
# Pieces of equal length are salted into buckets (the `lane` column), each numbered by one task.
# These are approximate limits on a bucket's token count and its fraction of all pieces.
LANE_TOKENS = 1 << 22
SALT_BUCKET_FRACTION = 1 / 1024
_ID_BYTES = 4
# Tokenizer encodings are large, so small batches are fastest.
_ENCODE_BATCH_SIZE = 4
_SLOT_COLUMNS = (
    "slot_length",
    "first_number",
    "places",
    "first_sequence",
    "each",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    separator: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append `separator`, and split it every `capacity` tokens.

    Returns `doc_id`, 0-based `piece`, `start`, `length`, and `ids` as little-endian unsigned 32-bit
    integers. A null or empty text yields only the separator. Rows with a null or duplicate id each
    produce their own pieces. Other columns are ignored.
    """
    encoder = WorkerSingleton(
        docs.sparkSession,
        _build_chunk_encoder,
        read_tokenizer_definition(tokenizer_path),
    )
    texts = docs.select(col(doc_id).alias("doc_id"), sanitize_text(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        partial(_tokenize_and_split_batches, encoder, capacity, separator),
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence. Requires `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length,
    including duplicate rows, are assigned in input order. Both columns are null for a piece whose
    length is null, not positive or above `capacity`.
    """
    scratch = Scratch(pieces.sparkSession)
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    rows = scratch.keep(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            coalesce(valid_length, lit(0)).alias("length"),
            monotonically_increasing_id().alias("row"),
        )
    )
    histogram = dict(rows.groupBy("length").count().collect())
    plan = plan_packing(
        {length: count for length, count in histogram.items() if length}, capacity
    )
    log.info(
        "%d sequences; no packing has fewer than %d", plan.sequences, plan.lower_bound
    )

    index_in_slot = col("number") - col("first_number")
    join_condition = (col("length") == col("slot_length")) & index_in_slot.between(
        0, col("places") - 1
    )
    return (
        _number_rows_by_length(scratch, rows, histogram)
        .join(broadcast(_build_slot_table(scratch.spark, plan)), join_condition, "left")
        .select(
            "piece.*",
            (col("first_sequence") + floor(index_in_slot / col("each"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + index_in_slot % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    piece = struct("offset", "doc_id", "length", col("ids").cast("string").alias("ids"))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        array_join("pieces.ids", "").cast("binary").alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _number_rows_by_length(
    scratch: Scratch, rows: DataFrame, histogram: dict[int, int]
) -> DataFrame:
    """Add a 0-based row `number` within each length, salting common lengths to avoid skew."""
    max_bucket_rows = SALT_BUCKET_FRACTION * sum(histogram.values()) + 1
    buckets_per_length = [
        int(histogram.get(length, 0) / min(LANE_TOKENS / (length + 1), max_bucket_rows))
        + 1
        for length in range(max(histogram, default=0) + 1)
    ]
    num_buckets = from_json(lit(str(buckets_per_length)), "array<long>")[col("length")]
    rows = rows.withColumn("lane", pmod(xxhash64("row"), num_buckets))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        rows.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("row")) - 1
    )
    rows = rows.join(
        materialize_lookup(scratch, bucket_offsets, 48), ["length", "lane"]
    )
    return rows.withColumn("number", col("before") + index_in_bucket)


def _build_slot_table(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build a lookup table of the piece-number range assigned to each configuration and length."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for configuration, copies in plan.copies.items():
        offset = 0
        for length, pieces_per_sequence in configuration:
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    pieces_per_sequence * copies,
                    first_sequence,
                    pieces_per_sequence,
                    offset,
                )
            )
            assigned_counts[length] += pieces_per_sequence * copies
            offset += pieces_per_sequence * length
        first_sequence += copies
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), list(_SLOT_COLUMNS)))


def _build_chunk_encoder(definition: str) -> MemoizedFunction:
    tokenizer = load_tokenizer(definition)

    def encode_chunks(chunks: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(chunks), _ENCODE_BATCH_SIZE):
            batch = chunks[start : start + _ENCODE_BATCH_SIZE]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    return MemoizedFunction(
        lambda chunks: pa.array(encode_chunks(chunks), pa.list_(pa.uint32()))
    )


def _tokenize_and_split_batches(
    encoder: WorkerSingleton,
    capacity: int,
    separator: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, TOKENIZING_SLICE_BYTES):
        encoded = encoder.get().joined(split_chunks(batch["text"]))
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        token_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), separator
        ).astype("<u4")
        row_indices, piece_indices = expand_counts(token_counts // capacity + 1)
        lengths = np.minimum(
            token_counts[row_indices] + 1 - piece_indices * capacity, capacity
        )
        byte_offsets = np.concatenate(([0], np.cumsum(lengths) * _ID_BYTES)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(row_indices), buffers),
            }
        )
