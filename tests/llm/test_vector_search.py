"""Test MaxScore top-k search against brute-force scoring of every query-candidate pair."""

import math
import random

import pytest

from quotelake.llm import vector_search
from quotelake.llm.vector_search import quantize, top_k_search


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    return sorted(
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in queries
        for scored in [
            sorted(
                (-sum(a * b for a, b in zip(query, v)), i)
                for i, v in candidates
                if i != query_id
            )
        ]
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1)
    )


def run_top_k_search(
    spark, queries: list[tuple], candidates: list[tuple], k: int = 5
) -> list[tuple]:
    input_dfs = (
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
        .coalesce(2)
        .selectExpr("*", "'other' AS tile")
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, top_k_search(*input_dfs, k).collect()))


@pytest.mark.parametrize(
    "values", [range(-99, 100), (-1, 0, 0, 0, 1), range(2**28, 2**28 + 3)], ids=str
)
def test_tiled_search_handles_dense_vectors_ties_and_large_components(
    spark, monkeypatch, values
):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_TILE_SIDE", 3_000)
    rng = random.Random(0)
    rows = [
        (vec_id, rng.choices(values, k=12))
        for vec_id in rng.sample(range(-999, 999), 600)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(1_000, 1_300)]
    assert run_top_k_search(spark, rows[::3], rows) == brute_force_top_k(
        rows[::3], rows, 5
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(0, [1, 2]), (1, [-5]), (2, []), (3, [-1, -1, 7]), (4, [0, 1])]
    rows = [
        *valid_rows,
        (4, [0, 1]),
        (4, [-9, 9]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    assert run_top_k_search(spark, rows, rows) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_clamps_overflowing_scores_to_long_range(spark):
    rows = [(0, [2**62]), (1, [2**62]), (2, [-(2**62)])]
    assert run_top_k_search(spark, rows[:1], rows) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, -(2**63)),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert (
        run_top_k_search(spark, [], [(1, [1])])
        == run_top_k_search(spark, [(1, [1])], [])
        == []
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    rows = [[0.5, -0.001, 0.999], None, [1.0, None], [math.nan], [-math.inf], []]
    embeddings_df = spark.createDataFrame(
        list(enumerate(rows)), "vec_id long, embedding array<float>"
    )
    assert dict(quantize(embeddings_df).collect()) == {0: [128, -1, 255], 5: []}
