"""Test suffix arrays and repeated span removal against brute-force implementations."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import repeated_spans
from quotelake.llm.repeated_spans import remove_repeats
from quotelake.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tests.llm.corpus import (
    get_texts_by_id,
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_words,
)


def brute_force_span_removal(
    texts: dict[int, str], length: int, keep_first: bool
) -> dict[int, tuple]:
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[pos : pos + length]
        for data in encoded.values()
        for pos in range(len(data) - length + 1)
    )
    seen, result = set(), {}
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            window = data[pos : pos + length]
            if counts[window] > 1:
                if window in seen or not keep_first:
                    removal_mask[pos : pos + length] = b"\1" * length
                seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return result


def run_span_removal(
    spark, rows: list[tuple], length: int, keep_first: bool
) -> dict[int, tuple]:
    result = remove_repeats(
        make_documents_df(spark, rows), length, keep_first
    ).collect()
    assert all(row.text == row.kept.decode(errors="replace") for row in result)
    return {
        row.doc_id: (row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=12, max_size=60).map(bytes),
    st.integers(1, 12),
)
def test_longest_previous_factors_match_brute_force(data, depth):
    suffixes = [data[pos : pos + depth] for pos in range(len(data) - depth + 1)]
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(suffixes)), depth
    )
    assert [suffixes[pos] for pos in suffix_array] == sorted(suffixes)
    assert longest_previous_factors(suffix_array, lcp_array).tolist() == [
        max(
            (
                len(os.path.commonprefix([suffix, previous]))
                for previous in suffixes[:pos]
            ),
            default=0,
        )
        for pos, suffix in enumerate(suffixes)
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_duplicates_shared_passages_and_periodic_text(spark, keep_first):
    base_words = generate_words(1, 300)
    passage = " ".join(generate_words(2, 60))
    min_length_span = "".join(random.Random(3).choices("abcdef", k=200))
    texts = [
        " ".join(base_words),
        " ".join(base_words),
        " ".join(replace_words(base_words, 40, 55, 200)),
        f"{' '.join(generate_words(4, 80))} {passage} between {passage}",
        passage + " and more",
        "x" * 200,
        "y" * 201,
        "é " * 2_000,
        f"1{min_length_span}2",
        f"3{min_length_span}4",
        f"5{min_length_span[:199]}",
        min_length_span[199:] + "2",
        "é" + "z1" * 99 + "w" + "ü",
        "©" + "z1" * 99 + "w" + "ö",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert run_span_removal(spark, rows, 200, keep_first) == brute_force_span_removal(
        get_texts_by_id(rows), 200, keep_first
    )


@pytest.mark.parametrize("length, keep_first", [(30, True), (6, False)])
def test_salted_anchors_and_shuffle_joins_match_brute_force(
    spark, monkeypatch, as_if_large, length, keep_first
):
    monkeypatch.setattr(repeated_spans, "WINDOWS_PER_SALT", 25)
    rng = random.Random(length)
    passage = " ".join(generate_words(5, 9))
    rows = [
        (
            doc_id,
            "".join(rng.choices(["a", "b", "ab " * 5, passage], k=rng.randint(0, 12))),
        )
        for doc_id in rng.sample(range(1_000), 120)
    ]
    assert run_span_removal(
        spark, rows, length, keep_first
    ) == brute_force_span_removal(get_texts_by_id(rows), length, keep_first)


def test_empty_input_returns_no_rows(spark):
    assert run_span_removal(spark, [], 200, True) == {}
