"""Tests for benchmark contamination detection, checked against a brute-force sliding window search."""

import math
import random
import re
from collections import Counter

import pytest

from quotelake.llm.decontamination import MultiIndex, find_benchmark_items
from tests.llm.corpus import (
    get_texts_by_id,
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_words,
)


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.casefold())
    return [
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    ]


def brute_force_matches(
    doc_texts: dict[int, str], item_texts: dict[int, str]
) -> dict[tuple[int, int], float]:
    shingles_by_item = {
        item_id: shingles(text)
        for item_id, text in item_texts.items()
        if shingles(text)
    }
    item_freq = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in set(item_shingles)
    )

    def sum_idf_weights(terms) -> int:
        return sum(
            round(math.log2(1 + len(shingles_by_item) / max(item_freq[shingle], 1)))
            for shingle in terms
        )

    def weighted_jaccard(window: list[tuple], item_shingles: set[tuple]) -> float:
        known = set(window) & item_freq.keys()
        unknown = [shingle for shingle in window if shingle not in item_freq]
        return sum_idf_weights(known & item_shingles) / (
            sum_idf_weights(known | item_shingles) + sum_idf_weights(unknown)
        )

    max_similarities = {
        (doc_id, item_id): max(
            weighted_jaccard(
                doc_shingles[start : start + len(item_shingles)], set(item_shingles)
            )
            for start in range(len(doc_shingles))
        )
        for doc_id, doc_shingles in (
            (doc_id, shingles(text)) for doc_id, text in doc_texts.items()
        )
        for item_id, item_shingles in shingles_by_item.items()
        if not set(item_shingles).isdisjoint(doc_shingles)
    }
    return {
        pair: similarity
        for pair, similarity in max_similarities.items()
        if similarity >= 0.8
    }


def run_benchmark_search(spark, rows: list[tuple], items: list[tuple]) -> dict:
    benchmark_df = make_documents_df(spark, items).withColumnRenamed(
        "doc_id", "item_id"
    )
    return {
        (row.doc_id, row.item_id): row
        for row in find_benchmark_items(
            make_documents_df(spark, rows), benchmark_df
        ).collect()
    }


def make_contaminated_doc(
    doc_id: int, prefix_length: int, words: list[str], suffix_length: int = 30
) -> tuple[int, str]:
    return doc_id, " ".join(
        [
            *generate_words(1_000 + doc_id, prefix_length),
            *words,
            *generate_words(2_000 + doc_id, suffix_length),
        ]
    )


def test_matches_exact_and_near_duplicates_but_not_fragments(spark):
    short_item = generate_words(1, 14)
    long_item = generate_words(2, 60)
    shared_prefix = generate_words(3, 25)
    german_item = "Die große Straße führt über den Fluß zum Schloß".split()
    item_words = [
        short_item,
        long_item,
        shared_prefix + generate_words(4, 8),
        shared_prefix + generate_words(5, 8),
        german_item,
        ["just", "three", "words"],
        short_item,
    ]
    items = [
        *enumerate(map(" ".join, item_words)),
        (1, " ".join(long_item)),
        (7, None),
        (8, "?!"),
        (None, "the smallest id"),
    ]
    rows = [
        make_contaminated_doc(0, 0, short_item, 0),
        make_contaminated_doc(1, 240, long_item),
        make_contaminated_doc(2, 17, replace_words(long_item, 30)),
        make_contaminated_doc(3, 17, replace_words(long_item, 10, 25, 40)),
        make_contaminated_doc(4, 17, long_item[:52], 0),
        make_contaminated_doc(5, 17, long_item[:30]),
        make_contaminated_doc(6, 17, shared_prefix),
        make_contaminated_doc(7, 17, [word.upper() + "!!" for word in german_item]),
        make_contaminated_doc(
            8, 17, [*long_item[:20], "inserted", *long_item[20:], *item_words[3]]
        ),
        make_contaminated_doc(9, 17, item_words[5]),
        (10, "Just three words."),
        *make_edge_case_rows(),
    ]
    result = run_benchmark_search(spark, rows, items)
    assert result.keys() == {
        (0, 0),
        (0, 6),
        (1, 1),
        (2, 1),
        (4, 1),
        (7, 4),
        (8, 1),
        (8, 3),
        (10, 5),
    }
    expected = brute_force_matches(get_texts_by_id(rows), get_texts_by_id(items))
    assert {pair: row.similarity for pair, row in result.items()} == pytest.approx(
        expected
    )
    assert (result[1, 1].start_word, result[1, 1].hamming) == (240, 0)


def test_matches_long_items_with_shuffle_joins(spark, as_if_large):
    long_item = generate_words(1, 3_000)
    short_item = generate_words(2, 20)
    rows = [
        make_contaminated_doc(0, 5_000, replace_words(long_item, 100, 2_000)),
        *(make_contaminated_doc(doc_id, doc_id, short_item) for doc_id in range(1, 9)),
    ]
    result = run_benchmark_search(
        spark, rows, list(enumerate(map(" ".join, (long_item, short_item))))
    )
    assert {pair: row.similarity for pair, row in result.items()} == pytest.approx(
        {(0, 0): 2_986 / 3_006} | {(doc_id, 1): 1 for doc_id in range(1, 9)}
    )


def test_multi_index_returns_exactly_the_pairs_within_hamming_radius(spark):
    rng = random.Random(0)
    items = [rng.getrandbits(64) for _ in range(20)]
    bit_masks = [1 << bit for bit in range(64)]
    windows = [
        item ^ sum(rng.sample(bit_masks, flip_count))
        for item in items
        for flip_count in range(18)
    ]

    def make_fingerprints_df(fingerprints: list[int], schema: str):
        return spark.createDataFrame(
            [
                (i, 9, value - (value >> 63 << 64))
                for i, value in enumerate(fingerprints)
            ],
            schema,
        )

    matches_df = MultiIndex(radius=14).join(
        make_fingerprints_df(windows, "window int, length int, fingerprint long"),
        make_fingerprints_df(items, "item int, length int, item_fingerprint long"),
        len(items),
    )
    assert {(row.window, row.item) for row in matches_df.collect()} == {
        (w, i)
        for w, window in enumerate(windows)
        for i, item in enumerate(items)
        if (window ^ item).bit_count() <= 14
    }


def test_empty_corpus_or_benchmark_returns_no_rows(spark):
    rows = [make_contaminated_doc(0, 9, [])]
    assert (
        run_benchmark_search(spark, rows, [])
        == run_benchmark_search(spark, [], rows)
        == {}
    )
