"""Approximate nearest-neighbour search by cosine, using multi-probe p-stable LSH on unit vectors.

Rows are randomly partitioned into shards, each with its own hash tables, so a skewed bucket is
spread across all shards. Each query block is replicated to every shard, where candidates from all
tables are merged and reranked exactly. A task emits only the shard's top k per query, so candidate
pairs are never shuffled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chatledger.llm.multiprobe import HashFamily, HashTables, fit_hash_family
from chatledger.llm.staging import workspace
from chatledger.runtime import Scratch

# Approximate number of vector components per shard or query block.
SHARD_COMPONENTS = 1 << 21
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(("query", "query_id", "row", "vec_id"), pa.int64())
    | {"score": pa.float64()}
)
_RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


class _Vectors(NamedTuple):
    """A materialized DataFrame of `row`, `vec_id` and `vector`, with its row count and dimensions."""

    rows: DataFrame
    count: int
    dimensions: int

    @property
    def shard_rows(self) -> int:
        return max(SHARD_COMPONENTS // max(self.dimensions, 64), 1)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    sample_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs require `vec_id` and `embedding`; other columns are ignored. The score is the cosine
    similarity of the input vectors in double precision, with ties broken by the smaller id. Every
    row is indexed. The hash family is tuned to reach the target `recall` on `sample_queries`
    sampled queries. Queries with fewer than `k` matches fall back to exact search.

    A row is excluded if its id is null, or its vector is null, zero, not of the most common length
    or has a null or non-finite component. A query never matches a row with the same id. Duplicate
    rows are treated as separate candidates and separate queries.
    """
    with workspace(vectors.sparkSession) as scratch:
        corpus, query_set = _prepare_search_inputs(scratch, vectors, queries)
        family = _tune_hash_family(corpus, query_set, k, recall, sample_queries, seed)
        matches = scratch.keep(_search(corpus, query_set, k, family))
        complete_queries = matches.where(col("rank") == k).select("query")
        incomplete_queries = query_set.rows.join(
            complete_queries, col("row") == col("query"), "left_anti"
        )
        incomplete_queries, metrics = scratch.keep_and_measure(
            incomplete_queries, count=F.count("*")
        )
        if metrics["count"]:
            exact_matches = _search(
                corpus,
                query_set._replace(rows=incomplete_queries, count=metrics["count"]),
                k,
                None,
            )
            matches = matches.join(complete_queries, "query", "left_semi").unionByName(
                exact_matches
            )
        return Scratch(scratch.spark).keep(matches.select(*_RESULT_COLUMNS))


def measure_recall(
    found: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 5
) -> float:
    """Return recall@k of `found` against a brute-force search, or 1 if there are no neighbours."""
    with workspace(vectors.sparkSession) as scratch:
        ground_truth = _search(
            *_prepare_search_inputs(scratch, vectors, queries), k, None
        )
        hits = found.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
        joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
        num_hits, num_expected = joined.agg(F.count("hit"), F.count("*")).head()
    return num_hits / num_expected if num_expected else 1.0


def _prepare_search_inputs(
    scratch: Scratch, vectors: DataFrame, queries: DataFrame
) -> tuple[_Vectors, _Vectors]:
    valid_vectors = scratch.keep(_filter_valid_vectors(vectors))
    length = size("vector")
    length_counts = valid_vectors.groupBy(length.alias("length")).count()
    dimensions, count = length_counts.orderBy(desc("count"), "length").head() or (0, 0)
    valid_queries = _filter_valid_vectors(queries).where(length == dimensions)
    valid_queries, metrics = scratch.keep_and_measure(valid_queries, count=F.count("*"))
    corpus = _Vectors(valid_vectors.where(length == dimensions), count, dimensions)
    return corpus, _Vectors(valid_queries, metrics["count"], dimensions)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return rows.where(is_valid).withColumn("row", monotonically_increasing_id())


def _tune_hash_family(
    corpus: _Vectors,
    query_set: _Vectors,
    k: int,
    recall: float,
    sample_size: int,
    seed: int,
) -> HashFamily | None:
    """Fit a hash family to sampled queries and their exact neighbours; None if there are none."""
    sampled_queries = query_set.rows.orderBy(
        xxhash64("vec_id", lit(seed)), "row"
    ).limit(sample_size)
    ground_truth = _search(
        corpus, query_set._replace(rows=sampled_queries, count=sample_size), k, None
    )
    pairs = (
        corpus.rows.join(broadcast(ground_truth.select("query", "row")), "row")
        .groupBy("query")
        .agg(collect_list("vector").alias("neighbours"))
        .join(broadcast(sampled_queries), col("query") == col("row"))
        .select("vector", "neighbours")
        .collect()
    )
    if not pairs:
        return None
    queries = _l2_normalize(np.array([vector for vector, _ in pairs]))
    neighbours = [_l2_normalize(np.array(vectors)) for _, vectors in pairs]
    return fit_hash_family(
        queries, neighbours, recall, min(corpus.count, corpus.shard_rows), seed
    )


def _search(
    corpus: _Vectors, query_set: _Vectors, k: int, family: HashFamily | None
) -> DataFrame:
    """Search every shard with every query block, using brute force if `family` is None."""
    partition_counts = {
        "shard": corpus.count // corpus.shard_rows + 1,
        "block": query_set.count // query_set.shard_rows + 1,
    }

    def assign_tiles(
        rows: DataFrame, partition_col: str, replication_col: str, is_query: bool
    ) -> DataFrame:
        rows = rows.withColumn(
            partition_col, pmod(F.hash("row"), lit(partition_counts[partition_col]))
        )
        rows = rows.withColumn(
            replication_col,
            explode(sequence(lit(0), lit(partition_counts[replication_col] - 1))),
        )
        return rows.withColumn("is_query", lit(is_query))

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(family, k, tile)

    matches = (
        assign_tiles(corpus.rows, "shard", "block", False)
        .unionByName(assign_tiles(query_set.rows, "block", "shard", True))
        .groupBy("shard", "block")
        .applyInArrow(search_tile, from_arrow_schema(_MATCH_SCHEMA))
    )
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id", "row")
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _search_tile(family: HashFamily | None, k: int, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by(
        [("is_query", "ascending"), ("vec_id", "ascending"), ("row", "ascending")]
    )
    shard_size = len(tile) - int(tile["is_query"].to_numpy().sum())
    if shard_size in (0, len(tile)):
        return _MATCH_SCHEMA.empty_table()
    rows = tile["row"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    vectors = _rescale_vectors(
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    norms = np.linalg.norm(vectors, axis=1)
    tables = family and HashTables(
        family, vectors[:shard_size] / norms[:shard_size, None]
    )

    matches = []
    for query in range(shard_size, len(tile)):
        candidates = (
            tables.candidates(vectors[query] / norms[query])
            if tables
            else np.arange(shard_size)
        )
        candidates = candidates[ids[candidates] != ids[query]]
        # Unlike a matrix product, einsum sums identical rows the same way at any position, so they tie.
        scores = np.einsum("ij,j->i", vectors[candidates], vectors[query]) / (
            norms[candidates] * norms[query]
        )
        top_k = _top_k_indices(scores, k)
        matches.append((np.full(len(top_k), query), candidates[top_k], scores[top_k]))
    query, candidates, scores = map(np.concatenate, zip(*matches))
    return pa.table(
        [rows[query], ids[query], rows[candidates], ids[candidates], scores],
        schema=_MATCH_SCHEMA,
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= cutoff)
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow; cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
