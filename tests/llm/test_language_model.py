"""Tests for the hidden Markov model against brute-force path enumeration, and the language model on held-out text."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from quotelake.llm import language_model
from quotelake.llm.batches import sizes_to_offsets
from quotelake.llm.hidden_markov import HiddenMarkovModel
from quotelake.llm.language_model import score_texts, train_language_model
from tests.llm.corpus import (
    get_texts_by_id,
    make_documents_df,
    make_edge_case_rows,
    tokenize_on_whitespace,
)

SAMPLE_DIRICHLET = np.random.default_rng(1).dirichlet
MODEL = HiddenMarkovModel(
    SAMPLE_DIRICHLET(np.ones(3)),
    SAMPLE_DIRICHLET(np.ones(3), 3),
    SAMPLE_DIRICHLET(np.ones(4), 3).T,
)
SEQUENCES = [[0, 3], [2], [1, 1, 0, 2, 3], [3, 0, 0]]


def compute_path_probabilities(sequence: list[int]) -> dict[tuple, float]:
    return {
        path: MODEL.initial[path[0]]
        * math.prod(MODEL.transitions[transition] for transition in pairwise(path))
        * math.prod(MODEL.emissions[emission] for emission in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_backward_matches_path_enumeration():
    counts = MODEL.no_counts()
    for sequence in SEQUENCES:
        likelihood = sum(compute_path_probabilities(sequence).values())
        for path, probability in compute_path_probabilities(sequence).items():
            for index in [
                *zip(sequence, path),
                *((4 + a, b) for a, b in pairwise(path)),
                (-1, path[0]),
            ]:
                counts[index] += probability / likelihood
    packed = np.concatenate(SEQUENCES), sizes_to_offsets(
        [len(sequence) for sequence in SEQUENCES]
    )
    assert MODEL.expected_counts(*packed) == pytest.approx(counts, rel=1e-4)
    assert 10 ** MODEL.log10_likelihoods(*packed) == pytest.approx(
        [sum(compute_path_probabilities(sequence).values()) for sequence in SEQUENCES]
    )


def generate_sentences(seed: int) -> list[str]:
    """Generate tokens from a synthetic language that cycles through three word classes."""
    rng = random.Random(seed)
    return [
        f"{word_class}{rng.randrange(8)}"
        for word_class in ("Who", "does", "what") * rng.randint(5, 120)
    ]


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    model = train_language_model(
        make_documents_df(
            spark, [(seed, " ".join(generate_sentences(seed))) for seed in range(1_500)]
        )
    )
    words = generate_sentences(-1_501)
    texts = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    original, shuffled = (
        score_texts(make_documents_df(spark, texts), model).orderBy("doc_id").collect()
    )
    assert original.unigram_score == pytest.approx(shuffled.unigram_score)
    # Knowing the next word's class improves the log-likelihood by log10(3), about 0.477, per token.
    assert 0.4 < (original.score - original.unigram_score) / original.n_tokens < 0.5
    assert shuffled.score < shuffled.unigram_score


def test_counts_are_exact_for_broadcast_joined_and_unknown_tokens(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(language_model, "MOST_COMMON_TOKENS", 20)
    training_rows = [
        *((seed, " ".join(generate_sentences(seed))) for seed in range(9)),
        *make_edge_case_rows(),
    ]
    rows = [*training_rows, (50, "never seen WHO1 " * 40)]
    # A single-state HMM reduces to a unigram model, so its expected score can also be computed directly.
    model = train_language_model(
        make_documents_df(spark, training_rows), states=1, symbols=3, folds=1, passes=0
    )
    result = {
        row.doc_id: row
        for row in score_texts(make_documents_df(spark, rows), model).collect()
    }

    counts = Counter(
        token
        for text in get_texts_by_id(training_rows).values()
        for token in [*tokenize_on_whitespace(text), None]
    )
    assert (model.vocabulary.token_count, result.keys()) == (
        counts.total(),
        get_texts_by_id(rows).keys(),
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in get_texts_by_id(rows).items():
        tokens = [*tokenize_on_whitespace(text), None]
        unigram_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        assert result[doc_id][1:4] == (
            len(tokens),
            sum(t in counts for t in tokens),
            pytest.approx(unigram_score),
        )
        assert result[doc_id].score == pytest.approx(unigram_score, rel=0.05)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []), folds=1, passes=1)
    [row] = score_texts(make_documents_df(spark, [(1, "two words")]), model).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0))
    assert score_texts(make_documents_df(spark, []), model).isEmpty()
