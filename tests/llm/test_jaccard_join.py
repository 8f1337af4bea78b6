"""Tests for the Jaccard similarity join and connected components, checked against brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import components, jaccard_join, parcels, shingle_sets
from quotelake.llm.jaccard_join import (
    jaccard_components,
    jaccard_similarity_join,
    hamming_lower_bound,
)
from tests.llm.corpus import (
    get_texts_by_id,
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_words,
    tokenize_on_whitespace,
)


def shingles(text: str) -> frozenset:
    words = tokenize_on_whitespace(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(sets: dict[int, frozenset]) -> dict[tuple[int, int], float]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    pair_sizes = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in pair_sizes
        if 100 * overlap >= 80 * union
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        component_by_node |= dict.fromkeys(
            merged := component_by_node[a] | component_by_node[b], merged
        )
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_clusters(texts: dict[int, str]) -> set[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    return {
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in find_connected_components(
            sets, find_similar_pairs(sets)
        ).items()
    }


def families() -> list[tuple]:
    """Generate chains of near-duplicates around the similarity threshold, with a shared prefix and shuffled ids."""
    rng = random.Random(7)
    shared_prefix = generate_words(0, 9)
    texts = [generate_words(seed, 30 * seed) for seed in range(1, 5)]
    while len(texts) < 160:
        words = rng.choice(texts)
        words = replace_words(words, *rng.sample(range(len(words)), rng.randint(0, 3)))
        texts.append(words[rng.randint(0, 2) :])
    return [
        (doc_id, " ".join(shared_prefix + words))
        for doc_id, words in zip(rng.sample(range(999), 160), texts)
    ]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 30))
def test_suffix_filter_never_overestimates_hamming_distance(x, y, max_distance):
    assert (
        abs(len(x) - len(y))
        <= hamming_lower_bound(np.array(sorted(x)), np.array(sorted(y)), max_distance)
        <= len(x ^ y)
    )


def test_clustering_handles_threshold_boundary_short_texts_and_edge_cases(spark):
    words = generate_words(1, 104)
    other_words = generate_words(2, 104)
    texts = [
        *map(" ".join, (words, words[:84], words[:68], other_words, other_words[:83])),
        *(
            "Two Words",
            "two\n\twords ",
            "two words more",
            "É",
            "é",
            "la " * 9,
            "la " * 50,
        ),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = set(
        map(tuple, jaccard_components(make_documents_df(spark, rows)).collect())
    )
    assert result == brute_force_clusters(get_texts_by_id(rows))
    assert [root for doc_id, _, root in sorted(result) if 0 <= doc_id < 12] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
        10,
    ]


def test_tiling_bucketing_and_salting_preserve_components(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_TILE_SIDE", 4)
    monkeypatch.setattr(shingle_sets, "SHINGLES_PER_BUCKET", 400)
    monkeypatch.setattr(parcels, "MOST_DESTINATIONS", 4)
    rows = families()
    assert set(
        map(tuple, jaccard_components(make_documents_df(spark, rows)).collect())
    ) == brute_force_clusters(get_texts_by_id(rows))


def test_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    rows = families()
    edges_df, members_df = jaccard_similarity_join(make_documents_df(spark, rows))
    min_id_by_shingles = {
        shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    assert {row.doc_id: row.representative for row in members_df.collect()} == {
        doc_id: min_id_by_shingles[shingles(text)] for doc_id, text in rows
    }
    expected = find_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_shingles.items()}
    )
    assert sorted(map(tuple, edges_df.collect())) == [
        (*pair, pytest.approx(jaccard)) for pair, jaccard in sorted(expected.items())
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).isEmpty()


def test_finds_components_of_path_and_star_graphs_across_tasks(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    rng.shuffle(edges)
    result = components.connected_components(
        spark.createDataFrame(edges, "a long, b long"), folder
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, result)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
