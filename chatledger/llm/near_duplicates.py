"""Near-duplicate document clustering using DartMinHash signatures and LSH banding.

Two texts share an edge if the weighted Jaccard similarity of their shingle counts meets the
threshold, and a duplicate class is a connected component. Candidate pairs are never materialized:

1. Exact duplicates are collapsed into one text. Texts whose signatures match in a band share a
   bucket and are grouped by that bucket's representative text, the *pivot*.
2. Each pivot group is split into blocks of bounded size, each including the pivot. A task compares
   one block exactly and emits one edge per text, so large duplicate clusters take linear time.
3. In a multi-block group, texts not connected to the pivot (flagged `loose`) are also compared
   with the other blocks, unless they have too many unique shingles to match anything.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from chatledger.llm.darts import WeightedSets, compute_dart_signatures, count_shingles
from chatledger.llm.staging import (
    join_lookup,
    content_hash,
    materialize_lookup,
    sanitize_text,
    fetch_texts_by_key,
    flatten_struct,
    workspace,
)
from chatledger.llm.words import GOLDEN_RATIO_64, to_list_array, apply_in_slices, mix64
from chatledger.operators.components import connected_components
from chatledger.runtime import Scratch

# Approximate limits on the text size and the number of texts per block.
BLOCK_BYTES = 2 << 20
TEXTS_PER_BLOCK = 1024
_MATRIX_CELLS = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Resemblance:
    """Shingle size, similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity `s` shares no bucket with probability `(1 - s ** rows) ** bands`: by
    default 6 in 100,000 at 0.8, and 3 in 100 billion at 0.9. Pairs below the threshold get no edge.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError("the sizes must be positive, and the threshold in (0, 1]")


def label_near_duplicates(
    docs: DataFrame,
    rule: Resemblance = Resemblance(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `class_id` (the minimum id in the duplicate class) and `class_size` (its row count).

    Words are not normalized, and a text shorter than a shingle counts as one shingle. Null texts
    and texts without words form singleton classes. Repeated rows count as duplicates. The class id
    is null only if every id in the class is null. Long texts are not truncated.
    """
    docs, class_col = _attach_duplicate_classes(docs, rule, doc_id, text)
    labels = struct(
        coalesce(col(class_col).class_id, col(doc_id)).alias("class_id"),
        coalesce(col(class_col).class_size, lit(1)).alias("class_size"),
    )
    return flatten_struct(docs, labels).drop(class_col)


def drop_near_duplicates(
    docs: DataFrame,
    rule: Resemblance = Resemblance(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the minimum id per `label_near_duplicates` class.

    Null ids sort last. Ties between different texts with the same id are broken by content hash.
    If rows have the same id and text, an arbitrary one is kept.
    """
    docs, class_col = _attach_duplicate_classes(docs, rule, doc_id, text)
    class_info = col(class_col)
    is_canonical = (class_info.key == class_info.leading_key) & col(doc_id).eqNullSafe(
        class_info.class_id
    )
    canonical_docs = (
        docs.filter(is_canonical)
        .withColumn(class_col, class_info.key)
        .dropDuplicates([class_col])
    )
    return (
        docs.filter(class_info.isNull())
        .drop(class_col)
        .union(canonical_docs.drop(class_col))
    )


def _attach_duplicate_classes(
    docs: DataFrame, rule: Resemblance, doc_id: str, text: str
) -> tuple[DataFrame, str]:
    """Return `docs` with a duplicate-class struct column (null for singletons), and its name."""
    texts = docs.select(col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    texts = texts.withColumn("key", content_hash(col("text")))
    with workspace(docs.sparkSession) as scratch:
        signatures = scratch.keep(
            texts.select("key", "id", _apply_hash_udf(_buckets, rule).alias("buckets"))
            .groupBy("key")
            .agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                first("buckets").alias("buckets"),
            )
        ).filter(size("buckets") > 0)
        edges = _find_duplicate_edges(
            scratch, _group_by_pivot(scratch, texts.drop("id"), signatures), rule
        )
        components = connected_components(scratch, edges).withColumnRenamed(
            "node", "key"
        )
        members = scratch.keep(
            signatures.join(components, "key", "left").select(
                "key", "id", "copies", coalesce("least", "key").alias("component")
            )
        )
        classes = members.groupBy("component").agg(
            F.min("id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            F.min(struct(isnull("id"), "id", "key")).key.alias("leading_key"),
        )
        classes = materialize_lookup(
            scratch, classes.filter(col("class_size") > 1), 128
        )
        lookup = (
            members.select("key", "component")
            .join(classes, "component")
            .drop("component")
        )
        lookup = materialize_lookup(Scratch(docs.sparkSession), lookup, 128)
    return join_lookup(docs, content_hash(sanitize_text(text)), lookup)


def _group_by_pivot(
    scratch: Scratch, texts: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return one row per text and `pivot` of a shared bucket; `load` is its fraction of a block."""
    bucket_entries = signatures.select("key", explode("buckets").alias("bucket"))
    buckets = bucket_entries.groupBy("bucket").agg(
        count("*").alias("texts"), F.min(xxhash64("key")).alias("pivot")
    )
    shared_buckets = materialize_lookup(
        scratch, buckets.filter(col("texts") > 1).drop("texts"), 32
    )
    pivots = collect_set("pivot").alias("pivots")
    candidates = fetch_texts_by_key(
        scratch,
        texts,
        bucket_entries.join(shared_buckets, "bucket").groupBy("key").agg(pivots),
    )
    load = greatest(octet_length("text") / BLOCK_BYTES, lit(1 / TEXTS_PER_BLOCK))
    return candidates.select(
        explode("pivots").alias("pivot"), "key", "text", load.alias("load")
    )


def _find_duplicate_edges(
    scratch: Scratch, candidates: DataFrame, rule: Resemblance
) -> DataFrame:
    block_counts = candidates.groupBy("pivot").agg(ceil(F.sum("load")).alias("blocks"))
    large_groups = materialize_lookup(
        scratch, block_counts.filter(col("blocks") > 1), 32
    )
    num_blocks = coalesce("blocks", lit(1))
    all_block_ids = sequence(lit(0), num_blocks - 1)
    tiles = when(_is_pivot("key"), all_block_ids).otherwise(
        array(_block_id(num_blocks))
    )
    edges = scratch.keep(
        _compare_within_tiles(
            candidates.join(large_groups, "pivot", "left"), tiles, rule
        )
    )

    match_status = edges.join(large_groups, "pivot").groupBy("pivot", "key")
    match_status = match_status.agg(bool_and(~_is_pivot("leader")).alias("loose"))
    match_status, metrics = scratch.keep_and_measure(
        match_status, loose=count_if("loose")
    )
    if metrics["loose"]:
        large_group_texts = scratch.keep(
            candidates.join(match_status, ["pivot", "key"])
        )
        edges = edges.union(
            _find_cross_block_edges(
                scratch, _prune_candidates(scratch, large_group_texts, rule), rule
            )
        )
    return scratch.keep(
        edges.filter(col("key") != col("leader")).select("key", "leader")
    )


def _prune_candidates(
    scratch: Scratch, candidates: DataFrame, rule: Resemblance
) -> DataFrame:
    """Drop texts that provably have no match, checking groups with multiple `loose` blocks.

    Texts that only share boilerplate have more unique shingles than the threshold allows.
    """
    unmatched_loads = (
        candidates.filter("loose").groupBy("pivot").agg(F.sum("load").alias("total"))
    )
    large_groups = materialize_lookup(
        scratch, unmatched_loads.filter(col("total") > 1), 32
    )
    if large_groups.isEmpty():
        return candidates
    texts = (
        candidates.join(large_groups, "pivot", "left_semi")
        .select("key", "text")
        .dropDuplicates(["key"])
    )
    texts = scratch.keep(texts.withColumn("row", monotonically_increasing_id()))
    cells = texts.select("row", _apply_hash_udf(_cell_hashes, rule).alias("cells"))
    unique_counts = (
        cells.select(
            "row", size("cells").alias("total"), explode_outer("cells").alias("cell")
        )
        .groupBy("cell")
        .agg(
            count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("row", "total"))
        )
        .filter(col("holders") == 1)
        .groupBy("row", "total")
        .count()
    )
    below_threshold = unique_counts.filter(
        1 - col("count") / col("total") < rule.threshold - _ROUNDING_TOLERANCE
    )
    below_threshold = materialize_lookup(
        scratch, texts.join(below_threshold, "row").select("key"), 48
    )
    return candidates.join(below_threshold, "key", "left_anti")


def _find_cross_block_edges(
    scratch: Scratch, candidates: DataFrame, rule: Resemblance
) -> DataFrame:
    """Compare each block of texts not connected to the pivot with every block in its group."""
    is_unmatched = col("loose")
    unmatched_blocks = col("loose_blocks")
    matched_blocks = col("other_blocks")
    block_counts = candidates.groupBy("pivot").agg(
        ceil(F.sum(when(is_unmatched, col("load")).otherwise(0))).alias("loose_blocks"),
        ceil(F.sum(when(is_unmatched, 0).otherwise(col("load")))).alias("other_blocks"),
    )
    block_id = when(is_unmatched, _block_id(unmatched_blocks)).otherwise(
        unmatched_blocks + _block_id(matched_blocks)
    )
    paired_block_ids = sequence(
        lit(0), unmatched_blocks + when(is_unmatched, matched_blocks).otherwise(0) - 1
    )
    tiles = transform(
        paired_block_ids, lambda paired_id: sort_array(array(block_id, paired_id))
    )
    block_counts = materialize_lookup(
        scratch, block_counts.filter(unmatched_blocks > 0), 48
    )
    return _compare_within_tiles(candidates.join(block_counts, "pivot"), tiles, rule)


def _compare_within_tiles(
    candidates: DataFrame, tiles: Column, rule: Resemblance
) -> DataFrame:
    """Group texts by tile and label each with `leader`, the root of its component in that tile."""
    member = struct((~_is_pivot("key")).alias("follows"), "key", "text")
    return (
        candidates.withColumn("tile", explode(tiles))
        # Group by a single struct key so Spark does not reuse a join's partitioning by pivot.
        .groupBy(struct("pivot", "tile").alias("place"))
        .agg(sort_array(collect_list(member)).alias("members"))
        .select("place.pivot", "members")
        .mapInArrow(partial(_link_tiles, rule), "pivot long, key binary, leader binary")
    )


def _is_pivot(key_col: str) -> Column:
    return xxhash64(key_col) == col("pivot")


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("key", "pivot"), num_blocks)


def _apply_hash_udf(hash_fn: Callable[..., pa.Array], rule: Resemblance) -> Column:
    shingle_size = rule.shingle_words

    @arrow_udf("array<long>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda text_slice: hash_fn(count_shingles(text_slice, shingle_size), rule),
            texts,
        )

    return hash_texts("text")


def _buckets(sets: WeightedSets, rule: Resemblance) -> pa.Array:
    is_nonempty = sets.totals() > 0
    bands = compute_dart_signatures(sets, rule.bands * rule.rows)[is_nonempty].reshape(
        -1, rule.bands, rule.rows
    )
    buckets = np.arange(rule.bands, dtype=np.uint64)
    for row in range(rule.rows):
        buckets = mix64(buckets * GOLDEN_RATIO_64 + bands[:, :, row])
    return to_list_array(is_nonempty * rule.bands, buckets.ravel().view(np.int64))


def _cell_hashes(sets: WeightedSets, _: Resemblance) -> pa.Array:
    return to_list_array(sets.totals().astype(np.int64), sets.cells()[1].view(np.int64))


def _link_tiles(
    rule: Resemblance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, keys, texts = batch["members"].flatten().flatten()
        tile_sizes = batch["members"].value_lengths().to_numpy()
        roots = np.empty(len(keys), np.int64)
        for start, end in pairwise([0, *np.cumsum(tile_sizes).tolist()]):
            sets = count_shingles(
                pa.concat_arrays([texts[start:end]]), rule.shingle_words
            )
            roots[start:end] = start + _label_connected_components(
                _build_adjacency_matrix(sets, rule.threshold)
            )
        pivots = np.repeat(batch["pivot"].to_numpy(), tile_sizes)
        yield pa.record_batch(
            {"pivot": pivots, "key": keys, "leader": keys.take(roots)}
        )


def _build_adjacency_matrix(sets: WeightedSets, threshold: float) -> np.ndarray:
    """Flag the pairs that meet the threshold, using a matrix product over the shared cells."""
    set_indices, cells, _ = sets.cells()
    order = np.argsort(cells)
    set_indices = set_indices[order]
    cells = cells[order]
    is_repeat = np.concatenate(([False], cells[1:] == cells[:-1]))
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    num_columns = columns.max(initial=-1) + 1
    chunk_size = max(_MATRIX_CELLS // sets.size, 1)
    overlap = np.zeros((sets.size, sets.size))
    for start in range(0, num_columns, chunk_size):
        low, high = np.searchsorted(columns, (start, start + chunk_size))
        incidence = np.zeros(
            (sets.size, min(chunk_size, num_columns - start)), np.float32
        )
        incidence[set_indices[low:high], columns[low:high] - start] = 1
        overlap += incidence @ incidence.T
    required_overlap = sets.totals() * (
        threshold / (1 + threshold) - _ROUNDING_TOLERANCE
    )
    overlap -= required_overlap
    return overlap >= required_overlap[:, None]


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest node index in its component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
