"""Remove long repeated passages from a corpus using a suffix automaton per reference shard.

The corpus is matched against itself. Streaming every document through every shard's automaton
would be quadratic, so each word window is first routed to the only shard where it can match:

1. A window's *anchor* is the minimum hash of its shorter n-grams (a minimizer), so equal windows
   have equal anchors. Windows whose anchor occurs more than once are added to the reference, in the
   *home* shard of the anchor's first occurrence. All other text is unique and is never shuffled.
2. A hot anchor that would skew its shard, as in boilerplate, is replaced by full-window hashes.
   Two occurrences of each window are added to the reference as representatives.
3. A suffix automaton is built for each shard. The automata are broadcast if they are small enough
   in total; otherwise each is replicated only to the tasks that need it.
4. Blocks of passages are streamed through their shard's automaton, and the maximal span is removed
   wherever the matching statistic reaches the threshold. Hot shards are salted into many blocks.

Hashes are only used for routing; every removed span is an exact word-for-word match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chatledger.llm.automaton import SuffixAutomaton, build_repeat_automaton
from chatledger.llm.staging import (
    join_lookup,
    content_hash,
    materialize_lookup,
    sanitize_text,
    fetch_texts_by_key,
    flatten_struct,
    workspace,
)
from chatledger.llm.words import (
    WordOffsets,
    expand_counts,
    hash_ngrams,
    rolling_reduce,
    slice_batches,
)
from chatledger.runtime import Scratch

SHARD_BYTES = 1 << 16
BLOCK_BYTES = 1 << 18
# Anchors with more occurrences than this are rerouted by full-window hash (step 2).
HOT_ANCHOR_THRESHOLD = 16
# Texts are assigned to home shards in segments of 2 ** _SEGMENT_BITS windows.
_SEGMENT_BITS = 10

_RUN_SCHEMA = "key binary, copies long, anchor long, first int, windows int"
_PASSAGE_SCHEMA = (
    "key binary, home long, weight long, first_word long, first_byte long, text binary"
)
_AUTOMATON_SCHEMA = "shard long, words binary, states binary, edges binary"
_SPAN_SCHEMA = (
    "key binary, first_word long, end_word long, first_byte long, end_byte long"
)


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 35, text: str = "text"
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that occurs more than once.

    Repeats are detected on the input and all occurrences are removed, even within one document.
    Returns `docs` with the cleaned `text`, the `n_removed` word count and `removed_spans`: the
    maximal spans as end-exclusive word and UTF-8 byte offsets into the input. Whitespace outside
    the spans is preserved.

    Null, empty and too short texts are returned unchanged. Duplicate rows match each other, so the
    words are removed from all of them. Very long texts are distributed across many shards.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    spark = docs.sparkSession
    content = sanitize_text(text)
    texts = docs.select(content.alias("text")).withColumn(
        "key", content_hash(col("text"))
    )
    with workspace(spark) as scratch:
        passages = _route_candidate_passages(scratch, texts, min_words)
        spans = _merged(_find_repeated_spans(scratch, passages, min_words))
        spans = materialize_lookup(Scratch(spark), spans, 64 + 48 * size("spans"))
    docs, lookup_col = join_lookup(docs, content_hash(content), spans)
    removed_spans = coalesce(col(lookup_col)["spans"], array())
    n_removed = aggregate(
        removed_spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    cleaned_text = when(col(lookup_col).isNull(), col(text)).otherwise(
        _remove_spans(content, removed_spans)
    )
    new_columns = struct(
        n_removed.alias("n_removed"), removed_spans.alias("removed_spans")
    )
    return flatten_struct(docs.withColumn(text, cleaned_text), new_columns).drop(
        lookup_col
    )


def _route_candidate_passages(
    scratch: Scratch, texts: DataFrame, width: int
) -> DataFrame:
    """Return candidate repeated passages with their routing key (`home`) and reference weight."""
    with Scratch(scratch.spark) as temp_scratch:
        runs = _shared(
            temp_scratch,
            texts.mapInArrow(partial(_split_anchor_runs, width), _RUN_SCHEMA),
        )
        routes = _collect_runs_by_text(
            runs, "runs", crowded=col("occurrences") > HOT_ANCHOR_THRESHOLD
        )
        candidates = fetch_texts_by_key(scratch, texts, routes)

    hot_texts = candidates.withColumn("runs", F.filter("runs", lambda run: run.crowded))
    hot_texts = hot_texts.filter(size("runs") > 0)
    windows = _shared(
        scratch, hot_texts.mapInArrow(partial(_explode_windows, width), _RUN_SCHEMA)
    )
    is_representative = col("place").isin(col("first_place"), col("last_place"))
    rerouted = _collect_runs_by_text(windows, "rerouted", reference=is_representative)

    regular_runs = transform(
        F.filter("runs", lambda run: ~run.crowded),
        lambda run: run.dropFields("crowded").withField("reference", lit(True)),
    )
    all_runs = sort_array(concat(regular_runs, coalesce("rerouted", array())))
    routed = candidates.join(rerouted, "key", "left")
    routed = routed.select("key", "text", "copies", all_runs.alias("runs"))
    return routed.mapInArrow(partial(_extract_passages, width), _PASSAGE_SCHEMA)


def _shared(scratch: Scratch, runs: DataFrame) -> DataFrame:
    """Return the window runs whose anchor occurs more than once, with that anchor's `home`."""
    segment_hash = xxhash64("key", shiftright("first", _SEGMENT_BITS))
    position = shiftleft(segment_hash, _SEGMENT_BITS) + col("first") % (
        1 << _SEGMENT_BITS
    )
    runs = scratch.keep(runs).withColumn("place", position)
    anchors = runs.groupBy("anchor").agg(
        F.sum("copies").alias("occurrences"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
    )
    anchors = scratch.keep(anchors.filter(col("occurrences") > 1))
    routing_key = shiftright("first_place", _SEGMENT_BITS)
    return runs.join(anchors, "anchor").withColumn("home", routing_key)


def _collect_runs_by_text(
    runs: DataFrame, name: str, **flag_columns: Column
) -> DataFrame:
    """Collect each text's distinct runs into an array whose size does not grow with duplicates."""
    run = struct("first", "windows", "home", *flag_columns)
    return (
        runs.withColumns(flag_columns).groupBy("key").agg(collect_set(run).alias(name))
    )


def _find_repeated_spans(
    scratch: Scratch, passages: DataFrame, width: int
) -> DataFrame:
    text_bytes = octet_length("text")
    in_reference = col("weight") > 0
    passages, metrics = scratch.keep_and_measure(
        passages, size=F.sum(when(in_reference, text_bytes))
    )
    n_shards = (metrics["size"] or 0) // SHARD_BYTES + 1
    passages = passages.withColumn("shard", pmod(xxhash64("home"), lit(n_shards)))

    reference = passages.filter(in_reference).select("shard", "text", "weight")
    automata = reference.groupBy("shard").applyInArrow(
        _build_automaton, _AUTOMATON_SCHEMA
    )
    automata = materialize_lookup(
        scratch, automata, sum(map(octet_length, SuffixAutomaton._fields))
    )

    block_counts = passages.groupBy("shard").agg(
        ceil(F.sum(text_bytes) / BLOCK_BYTES).alias("blocks")
    )
    hot_shards = materialize_lookup(scratch, block_counts.filter(col("blocks") > 1), 32)
    salt = pmod(xxhash64("key", "first_word"), coalesce("blocks", lit(1)))
    blocks = (
        passages.join(hot_shards, "shard", "left")
        # Group by a single composite key so Spark does not reuse the join's partitioning by shard.
        .groupBy(array("shard", salt).alias("block"))
        .agg(
            collect_list(struct("key", "first_word", "first_byte", "text")).alias(
                "passages"
            )
        )
        .select(col("block")[0].alias("shard"), "passages")
    )
    return blocks.join(automata, "shard").mapInArrow(
        partial(_match_blocks, width), _SPAN_SCHEMA
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans. Spans share no windows, so none is nested."""
    span_struct = struct("first_word", "end_word", "first_byte", "end_byte")
    sorted_spans = col("ordered")

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left.end_word < right.first_word, lit(True))

    merged = zip_with(
        F.filter(
            sorted_spans,
            lambda span, index: has_gap(get(sorted_spans, index - 1), span),
        ),
        F.filter(
            sorted_spans,
            lambda span, index: has_gap(span, get(sorted_spans, index + 1)),
        ),
        lambda first_span, last_span: first_span.withField(
            "end_word", last_span.end_word
        ).withField("end_byte", last_span.end_byte),
    )
    spans_by_text = spans.groupBy("key").agg(
        sort_array(collect_list(span_struct)).alias("ordered")
    )
    return spans_by_text.select("key", merged.alias("spans"))


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove_byte_ranges(data: Column) -> Column:
        starts = concat(array(lit(0)), spans.end_byte)
        ends = concat(spans.first_byte, array(octet_length(data)))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substr(data, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "")

    return transform(array(text.cast("binary")), remove_byte_ranges)[0]


def _split_anchor_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text's windows into runs that share the same anchor occurrence."""
    ngram_size = width // 3 + 1
    for batch in slice_batches(batches):
        words = WordOffsets(batch["text"])
        ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
        row, window = expand_counts(np.maximum(words.counts - width + 1, 0))
        window_starts = words.offsets[row] + window
        anchors = rolling_reduce(ngram_hashes, width - ngram_size + 1, np.minimum)[
            window_starts
        ]
        anchor_is_last = ngram_hashes[window_starts + width - ngram_size] == anchors
        run_starts = np.flatnonzero(
            (window == 0) | anchor_is_last | (anchors != np.roll(anchors, 1))
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row[run_starts]),
                "copies": np.ones(len(run_starts), np.int64),
                "anchor": anchors[run_starts].view(np.int64),
                "first": window[run_starts].astype(np.int32),
                "windows": np.diff(run_starts, append=len(window_starts)).astype(
                    np.int32
                ),
            }
        )


def _explode_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode runs into one run per window, using the full-window hash as the anchor."""
    for batch in slice_batches(batches):
        words = WordOffsets(batch["text"])
        row, runs = _flatten_runs(batch)
        run, offset_in_run = expand_counts(runs["windows"])
        row = row[run]
        window = runs["first"][run] + offset_in_run
        anchors = hash_ngrams(words.hashes(), width)[words.offsets[row] + window]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row),
                "copies": batch["copies"].take(row),
                "anchor": anchors.view(np.int64),
                "first": window.astype(np.int32),
                "windows": np.ones(len(row), np.int32),
            }
        )


def _extract_passages(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same `home` and `reference` flag, and extract their text."""
    for batch in slice_batches(batches):
        words = WordOffsets(batch["text"])
        row, runs = _flatten_runs(batch)
        first_window = runs["first"].astype(np.int64)
        end_window = runs["first"] + runs["windows"]
        is_start = first_window != np.roll(end_window, 1)
        for group_key in (row, runs["home"], runs["reference"]):
            is_start |= group_key != np.roll(group_key, 1)
        row = row[is_start]
        first_window = first_window[is_start]
        end_window = end_window[np.roll(is_start, -1)]
        starts = words.starts[words.offsets[row] + first_window]
        ends = words.ends[words.offsets[row] + end_window + width - 2]
        passages = [words.data[start:end].tobytes() for start, end in zip(starts, ends)]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row),
                "home": runs["home"][is_start],
                "weight": batch["copies"].to_numpy()[row] * runs["reference"][is_start],
                "first_word": first_window,
                "first_byte": starts - words.bounds[row],
                "text": pa.array(passages, pa.binary()),
            }
        )


def _flatten_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    runs = batch["runs"].flatten()
    row, _ = expand_counts(batch["runs"].value_lengths().to_numpy())
    return row, {field.name: np.asarray(runs.field(field.name)) for field in runs.type}


def _build_automaton(shard: pa.Table) -> pa.Table:
    automaton = build_repeat_automaton(
        zip(shard["text"].to_pylist(), shard["weight"].to_pylist())
    )
    return pa.Table.from_pylist(
        [{"shard": shard["shard"][0].as_py(), **automaton._asdict()}]
    )


def _match_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans in each block's passages whose matching statistics are at least `width`."""
    for batch in batches:
        for index in range(len(batch)):
            automaton = SuffixAutomaton(
                *(batch[name][index].as_py() for name in SuffixAutomaton._fields)
            )
            keys, first_words, first_bytes, texts = batch["passages"][
                index
            ].values.flatten()
            words = WordOffsets(texts)
            row, position = expand_counts(words.counts)
            match_ends = np.flatnonzero(
                automaton.matching_statistics(texts.to_pylist()) >= width
            )
            is_start = (match_ends != np.roll(match_ends, 1) + 1) | (
                position[match_ends] == 0
            )
            first = match_ends[is_start] - width + 1
            last = match_ends[np.roll(is_start, -1)]
            row = row[first]
            word_base = first_words.to_numpy()[row]
            byte_base = first_bytes.to_numpy()[row] - words.bounds[row]
            yield pa.record_batch(
                {
                    "key": keys.take(row),
                    "first_word": word_base + position[first],
                    "end_word": word_base + position[last] + 1,
                    "first_byte": byte_base + words.starts[first],
                    "end_byte": byte_base + words.ends[last],
                }
            )
