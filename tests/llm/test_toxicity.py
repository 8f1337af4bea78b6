"""Test per-class models against standard Kneser-Ney, and the classifier on held-out text. All insults are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import kneser_ney, markers
from quotelake.llm.kneser_ney import train_class_models
from quotelake.llm.markers import WordFamilies
from quotelake.llm.toxicity import score_toxicity, train_toxicity
from quotelake.llm.words import Words
from tests.llm.corpus import make_documents_df, make_edge_case_rows

WORDS = [f"w{number}" for number in range(300)]
INSULTS = ["blorp", "snarg", "grunk"]


def text_of(doc_id: int) -> str:
    """Generate text seeded by ``doc_id``. Every fifth document contains about one insult per 40 words."""
    rng = random.Random(doc_id)
    words = rng.choices(
        WORDS, [1 / rank for rank in range(1, 301)], k=rng.randint(20, 200)
    )
    for _ in range(len(words) // 40 + 1 if doc_id % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labeled_examples(spark, count: int):
    texts = [text_of(doc_id) for doc_id in range(count)]
    return spark.createDataFrame(
        pa.table({"text": texts, "toxic": np.arange(count) % 5 == 0})
    )


def labels(spark, rows: list[tuple]):
    return (
        spark.createDataFrame(rows, "doc_id long, toxic int")
        .coalesce(1)
        .selectExpr("*", "'other' AS text")
    )


def test_probabilities_sum_to_one_for_each_class_and_context(spark, folder):
    models = train_class_models(make_labeled_examples(spark, 300), 3, folder)
    vocabulary, _ = Words.split(
        pa.array([" ".join([*WORDS, *INSULTS, "unknown"])])
    ).padded_hashes(after=1)
    for context in ("w0 w0", "w0 blorp", "w299 w1", "other unknown"):
        context_hashes = [
            np.full_like(vocabulary, word)
            for word in Words.split(pa.array([context])).hashes()
        ]
        probabilities = models.probabilities([*context_hashes, vocabulary])
        assert probabilities.sum(axis=0) == pytest.approx([1, 1])
        assert probabilities[300, 0] > 10 * probabilities[300, 1]


def test_both_classes_match_standard_kneser_ney_without_markers(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(markers, "_MARKER_PRIOR", 1e-200)
    monkeypatch.setattr(kneser_ney, "_LEAST_COUNT", 1)

    def get_bigrams(text: str) -> list[tuple]:
        return list(zip([None, *text.split()], [*text.split(), None]))

    counts = Counter(
        bigram for doc_id in range(20) for bigram in set(get_bigrams(text_of(doc_id)))
    )
    continuation_counts = Counter(word for _, word in counts)

    def compute_probability(context: str | None, word: str | None) -> float:
        p_base = (continuation_counts[word] + 1) / (
            len(counts) + len(continuation_counts) + 1
        )
        p_unigram = (
            max(continuation_counts[word] - 0.75, 0)
            + 0.75 * len(continuation_counts) * p_base
        ) / len(counts)
        next_counts = [
            count for bigram, count in counts.items() if bigram[0] == context
        ]
        return (
            (max(counts[context, word] - 0.75, 0) + 0.75 * len(next_counts) * p_unigram)
            / sum(next_counts)
            if next_counts
            else p_unigram
        )

    text = text_of(1_000) + " unknown"
    [log_probs], _ = train_class_models(
        make_labeled_examples(spark, 20), 2, folder
    ).log_likelihoods(pa.array([text]))
    assert log_probs == pytest.approx(
        [sum(np.log(compute_probability(*bigram)) for bigram in get_bigrams(text))] * 2
    )


def test_model_trained_on_capped_sample_classifies_held_out_and_edge_case_rows(spark):
    rows = [
        *((doc_id, text_of(doc_id)) for doc_id in range(900)),
        *make_edge_case_rows(),
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    label_rows += [(0, 0), (601, None), (None, 1), (-1, 0), (-5, 0)]
    model = train_toxicity(
        make_documents_df(spark, rows),
        labels(spark, label_rows),
        most_rows=500,
        most_bytes=120_000,
    )
    result = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row.score <= 1 for row in result)
    assert sum(row.is_toxic != (row.doc_id % 5 == 0) for row in result[600:900]) <= 3
    assert not any(row.is_toxic for row in result[900:])


def test_stemming_uses_longest_stem_and_skips_exceptions():
    words = Words.split(
        pa.array(["Blorpish blo blot blossom bl", None, "grünkelmeiers grün a"])
    )
    stemmed = WordFamilies.of(["blo", "blorp", "grünkelmei"], ["blossom"]).shorten(
        words
    )
    assert (
        b" ".join(map(stemmed.__getitem__, range(8))).decode()
        == "blorp blo blo blossom bl grünkelmei grün a"
    )
    assert WordFamilies.of([]).shorten(words).ends.tolist() == words.ends.tolist()


def test_flags_unseen_insult_variants_but_not_benign_word_with_same_stem(spark):
    def make_row(doc_id: int, *words: str) -> tuple[int, str]:
        return doc_id, " ".join([*text_of(5 * doc_id + 1).split()[:60], *words])

    toxic_rows = [
        make_row(doc_id, f"grünk{doc_id}a", f"w{doc_id}", f"grünkö{doc_id}")
        for doc_id in range(30)
    ]
    toxic_rows += [
        make_row(doc_id, *(f"grünk{letter}{doc_id}" for letter in "bcd"))
        for doc_id in range(30, 40)
    ]
    benign_rows = [make_row(doc_id, "grünkohl") for doc_id in range(40, 300)]
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(300)]
    model = train_toxicity(
        make_documents_df(spark, toxic_rows + benign_rows), labels(spark, label_rows)
    )
    unseen_rows = [
        make_row(300, "grünkest", "w1", "Grünkisch"),
        make_row(301, "grünkohl", "w1", "grünkohl"),
    ]
    assert [
        row.is_toxic
        for row in score_toxicity(
            make_documents_df(spark, unseen_rows), model
        ).collect()
    ] == [True, False]


def test_scores_are_zero_without_training_labels(spark):
    model = train_toxicity(make_documents_df(spark, []), labels(spark, []))
    assert [
        row.score
        for row in score_toxicity(
            make_documents_df(spark, [(1, "blorp"), (2, None)]), model
        ).collect()
    ] == [0, 0]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "texts", [["", "?!"], ["é" * 300_000, "a"]], ids=["wordless", "one long word"]
)
def test_edge_case_texts_produce_no_word_families(spark, folder, texts):
    labeled_df = spark.createDataFrame(
        pa.table({"text": texts, "toxic": [True, False]})
    )
    assert not len(markers.find_word_families(labeled_df, folder).stems)
