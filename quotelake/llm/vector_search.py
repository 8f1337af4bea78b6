"""Exact top-k inner-product search using MaxScore, over a grid of candidate shards and query blocks.

Each dimension is treated as a term whose postings are the candidates' components in that dimension.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import map_cogroups, find_run_offsets
from quotelake.llm.documents import deduplicate_by_key

# Approximate number of vector components that a task holds for each side (candidates and queries).
COMPONENTS_PER_TILE_SIDE = 2**21

_QUERY_BATCH_SIZE = 256
_FIRST_WINDOW, _LARGEST_WINDOW = 32, 2048

# Terms are non-essential while their upper bounds sum to at most this fraction of the threshold. Any value up to 1
# is exact, but near 1 half of all dense vectors survive pruning, and probing them costs more than traversal saves.
_NON_ESSENTIAL_SHARE = 0.4

_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(scale * x) for each finite, null-free ``embedding``."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return embeddings.filter(is_finite).selectExpr(
        "vec_id",
        f"transform(embedding, x -> floor({scale} * CAST(x AS DOUBLE))) AS vector",
    )


def _find_pairs_above_threshold(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and score of every pair that scores above its query's threshold."""
    bounds = np.maximum(
        np.maximum(queries * postings.max(axis=1), queries * postings.min(axis=1)), 0
    )
    terms = np.argsort(bounds, axis=1)
    # cum_bounds[q, n] is an upper bound on the total contribution of query q's n lowest-bound terms.
    cum_bounds = np.cumsum(
        np.hstack([0 * bounds[:, :1], np.take_along_axis(bounds, terms, axis=1)]),
        axis=1,
    )
    n_non_essential = (
        cum_bounds[:, 1:] <= _NON_ESSENTIAL_SHARE * thresholds[:, None]
    ).sum(axis=1)

    is_essential = np.argsort(terms, axis=1) >= n_non_essential[:, None]
    is_traversed = is_essential.any(axis=0)
    partial_scores = (queries * is_essential)[:, is_traversed] @ postings[is_traversed]

    partial_thresholds = (
        thresholds - cum_bounds[np.arange(len(queries)), n_non_essential]
    )
    query_idx, candidate_idx = np.nonzero(partial_scores > partial_thresholds[:, None])
    scores = partial_scores[query_idx, candidate_idx]
    n_unprobed = n_non_essential[query_idx]
    active = np.flatnonzero(n_unprobed)
    while len(active):
        n_unprobed[active] -= 1
        active_queries = query_idx[active]
        remaining = n_unprobed[active]
        term = terms[active_queries, remaining]
        scores[active] += (
            queries[active_queries, term] * postings[term, candidate_idx[active]]
        )
        active = active[
            (remaining > 0)
            & (
                scores[active] + cum_bounds[active_queries, remaining]
                > thresholds[active_queries]
            )
        ]
    above_threshold = (n_unprobed == 0) & (scores > thresholds[query_idx])
    return (
        query_idx[above_threshold],
        candidate_idx[above_threshold],
        scores[above_threshold],
    )


def _search_shard(
    queries: np.ndarray,
    query_ids: np.ndarray,
    postings: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the top ``k`` candidates per query. Candidates must be sorted by id so that ties go to the smaller id."""
    best_scores = np.full((len(queries), k), -math.inf, queries.dtype)
    best_ids = np.zeros((len(queries), k), np.int64)
    slot_query_idx = np.repeat(np.arange(len(queries)), k)
    start = 0
    while start < len(ids):
        window = slice(start, start + min(max(start, _FIRST_WINDOW), _LARGEST_WINDOW))
        query_idx, candidate_idx, scores = _find_pairs_above_threshold(
            queries, postings[:, window], best_scores[:, -1]
        )
        is_not_self = ids[window][candidate_idx] != query_ids[query_idx]
        query_idx = np.concatenate([slot_query_idx, query_idx[is_not_self]])
        scores = np.concatenate([best_scores.ravel(), scores[is_not_self]])
        merged_ids = np.concatenate(
            [best_ids.ravel(), ids[window][candidate_idx[is_not_self]]]
        )
        order = np.lexsort((-scores, query_idx))
        top_idx = order[find_run_offsets(query_idx[order])[:-1, None] + np.arange(k)]
        best_scores = scores[top_idx]
        best_ids = merged_ids[top_idx]
        start = window.stop
    is_found = best_scores.ravel() > -math.inf
    return pa.table(
        {
            "query_id": query_ids[slot_query_idx[is_found]],
            "vec_id": best_ids.ravel()[is_found],
            "score": np.clip(
                best_scores.ravel()[is_found], _LONG.min, _LONG.max
            ).astype(np.int64),
        }
    )


def _to_matrix(rows: pa.Table, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(rows), dimensions), np.int64)
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix


def top_k_search(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, excluding its own id. Ties go to the smaller id.

    Both tables have ``vec_id`` and an integer ``vector``. Each task searches one shard for one block of queries,
    and the per-shard results are merged. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``.

    Rows with a null id, vector or component are dropped, and duplicate ids keep the greatest vector. Shorter
    vectors are zero-padded, scores that overflow 64 bits are clamped to the long range, and empty input on
    either side returns no rows.
    """
    queries, candidates = (
        deduplicate_by_key(
            df.filter("forall(vector, x -> x IS NOT NULL)").selectExpr(
                "CAST(vec_id AS LONG) AS vec_id",
                "CAST(vector AS ARRAY<LONG>) AS vector",
            ),
            "vec_id",
            "vector",
        )
        for df in (queries, candidates)
    )
    (query_count, query_dims), (candidate_count, candidate_dims) = (
        df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
        for df in (queries, candidates)
    )
    dimensions = max(query_dims, candidate_dims)
    block_count = query_count * dimensions // COMPONENTS_PER_TILE_SIDE + 1
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    shard_count = max(
        candidate_count * dimensions // COMPONENTS_PER_TILE_SIDE + 1,
        parallelism // block_count,
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        weights, vectors = _to_matrix(block, dimensions), _to_matrix(shard, dimensions)
        # Doubles are fast, and exact for integers up to 2**53; fall back to Python integers for larger scores.
        score_bound = dimensions * math.prod(
            np.abs(matrix.astype(float)).max(initial=1) for matrix in (weights, vectors)
        )
        dtype = np.float64 if score_bound < 2**51 else object
        weights, postings = weights.astype(dtype), vectors.T.astype(dtype, order="C")
        query_ids = block["vec_id"].to_numpy()
        ids = shard["vec_id"].to_numpy()
        batches = (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, max(len(block), 1), _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            _search_shard(weights[batch], query_ids[batch], postings, ids, k)
            for batch in batches
        )

    def assign_tiles(df: DataFrame, block_expr: str, shard_expr: str) -> DataFrame:
        assigned = df.selectExpr(
            "*", f"{block_expr} AS block", f"{shard_expr} AS shard"
        )
        return assigned.selectExpr(
            f"block * {shard_count} + shard AS tile", "vec_id", "vector"
        )

    tile_results = map_cogroups(
        assign_tiles(
            queries,
            f"pmod(xxhash64(vec_id), {block_count})",
            f"explode(sequence(0L, {shard_count - 1}))",
        ),
        assign_tiles(
            candidates,
            f"explode(sequence(0L, {block_count - 1}))",
            f"pmod(xxhash64(vec_id), {shard_count})",
        ),
        "tile",
        search_tile,
        "query_id long, vec_id long, score long",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return tile_results.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        F.col("rank") <= k
    )
