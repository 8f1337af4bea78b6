"""Interpolated Kneser-Ney word n-gram models for toxic and ordinary text, with pooled counts.

Independently trained models differ by chance on every rare n-gram, and that noise outweighs the few
informative ones. Instead, each n-gram's class-specific count is interpolated with the pooled count of both
classes, weighted by the evidence that it is a toxicity marker. At the lowest order, both models back off to
the same pooled counts. Inflections of a marker stem are normalised to one token.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.functions.columns import aliased_exprs, sum_columns
from quotelake.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    concat_ranges,
    split_text_batches,
)
from quotelake.llm.markers import (
    CLASSES,
    WordFamilies,
    find_word_families,
    marker_log_odds,
    toxic_share,
)
from quotelake.llm.words import PUNCTUATION_SPLIT_TABLE, Words, hash_sequences
from quotelake.sources.location import Location, materialize

_DISCOUNT = 0.75

# Higher-order n-grams below this count are pruned, and all their probability mass goes to lower orders.
_LEAST_COUNT = 5


@dataclass(frozen=True)
class _Table:
    """Lookup table of numeric rows keyed by n-gram hash. The last row is the default for missing keys."""

    keys: pd.Index
    rows: np.ndarray

    @classmethod
    def collect(
        cls, df: DataFrame, word_cols: list[str], value_cols: list[str], absent: float
    ) -> "_Table":
        table = df.select(*word_cols, *value_cols).toArrow()
        keys = _hash_ngrams([table[name].to_numpy() for name in word_cols], len(table))
        return cls(
            pd.Index(keys),
            np.stack([np.append(table[name], absent) for name in value_cols], axis=1),
        )

    def get(self, words: list[np.ndarray], count: int) -> np.ndarray:
        return self.rows.take(self.keys.get_indexer(_hash_ngrams(words, count)), axis=0)


def _hash_ngrams(words: list[np.ndarray], count: int) -> np.ndarray:
    return hash_sequences(words) if words else np.zeros(count, np.uint64)


def _extract_ngrams(
    texts: pa.Array, order: int, families: WordFamilies
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each word or end token, as one array per position, and their count per text."""
    words = families.shorten(Words.split(texts, PUNCTUATION_SPLIT_TABLE))
    padded, bounds = words.padded_hashes(before=order - 1, after=1)
    starts = concat_ranges(bounds[:-1], words.counts + 1)
    return [padded[starts + shift] for shift in range(order)], words.counts + 1


@dataclass(frozen=True)
class ClassModels:
    """Discounted n-gram counts, context totals and backoff mass for both classes, at each order from unigrams up."""

    families: WordFamilies
    shared: _Table
    expressions: list[_Table]
    contexts: list[_Table]

    def probabilities(self, ngrams: list[np.ndarray]) -> np.ndarray:
        """Return P(last word | context) for each n-gram under the toxic and ordinary models."""
        count = len(ngrams[0])
        probabilities = self.shared.get(ngrams[-1:], count)
        for order, (ngram_table, context_table) in enumerate(
            zip(self.expressions, self.contexts), 1
        ):
            totals, backoff_mass = np.hsplit(context_table.get(ngrams[-order:-1], 1), 2)
            probabilities = (
                ngram_table.get(ngrams[-order:], count) + backoff_mass * probabilities
            ) / totals
        return probabilities

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's natural log-likelihood under the toxic and ordinary models, and its token count."""
        ngrams, counts = _extract_ngrams(texts, len(self.expressions), self.families)
        return (
            np.add.reduceat(
                np.log(self.probabilities(ngrams)), sizes_to_offsets(counts)[:-1]
            ),
            counts,
        )


def _with_smoothed_counts(counts: DataFrame, min_count: int) -> DataFrame:
    """Add each class's count interpolated with the ``shared`` count, plus its discounted count and backoff mass."""
    toxic_fraction = toxic_share(counts)
    # Ignore the first toxic occurrence. Every rare word in a toxic text has one, so it is not evidence.
    log_odds = marker_log_odds("toxic - 1", "ordinary", toxic_fraction)
    # Cap the interpolation weight below 1 so that every context has a nonzero count in both classes.
    counts = counts.selectExpr("*", f"0.999D / (1 + exp(-({log_odds}))) AS belief")
    for label, class_fraction in zip(CLASSES, (toxic_fraction, 1 - toxic_fraction)):
        counts = counts.selectExpr(
            "*",
            f"belief * {label} / {class_fraction}D + (1 - belief) * shared AS {label}_total",
            f"IF(shared >= {min_count}, greatest({label}_total - {_DISCOUNT}, 0), 0) AS {label}_kept",
            f"{label}_total - {label}_kept AS {label}_freed",
        )
    return counts


def train_class_models(
    examples: DataFrame, order: int, scratch: Location
) -> ClassModels:
    """Train both models on the ``text`` and boolean ``toxic`` columns. The models are smaller than the input text.

    Highest-order n-grams use document frequency and lower orders use continuation counts (the number of
    distinct preceding words), so repetition within a text has no effect.
    """
    word_cols = [f"word_{i}" for i in range(order)]
    families = find_word_families(examples, scratch)

    def extract_distinct_ngrams(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            ngrams, counts = _extract_ngrams(batch["text"], order, families)
            row_ids = np.repeat(np.arange(len(batch)), counts)
            _, first_indices = np.unique(
                hash_sequences([row_ids, *ngrams]), return_index=True
            )
            columns = {
                name: column[first_indices].view(np.int64)
                for name, column in zip(word_cols, ngrams)
            }
            yield pa.record_batch(
                columns | {"is_toxic": batch["toxic"].take(row_ids[first_indices])}
            )

    schema = ", ".join([*(f"{name} long" for name in word_cols), "is_toxic boolean"])
    counts = map_batches(examples, extract_distinct_ngrams, schema).select(
        *word_cols, *aliased_exprs(toxic="int(is_toxic)", ordinary="int(NOT is_toxic)")
    )
    count_exprs = aliased_exprs(
        toxic="count_if(toxic > 0)",
        ordinary="count_if(ordinary > 0)",
        shared="count(*)",
    )
    discounted_cols = [f"{label}_kept" for label in CLASSES]
    sum_cols = [
        f"{label}_{suffix}" for suffix in ("total", "freed") for label in CLASSES
    ]
    ngram_tables, context_tables = [], []
    for length in range(order, 0, -1):
        ngram_cols = word_cols[-length:]
        min_count = _LEAST_COUNT if length > 1 else 1
        counts = materialize(
            counts.groupBy(ngram_cols).agg(*count_exprs), "ngrams", scratch
        )
        smoothed = _with_smoothed_counts(counts, min_count)
        is_frequent = f"shared >= {min_count}"
        by_context = smoothed.groupBy(ngram_cols[:-1]).agg(
            *sum_columns(sum_cols), *aliased_exprs(shared="max(shared)")
        )
        ngram_tables.insert(
            0,
            _Table.collect(
                smoothed.where(is_frequent), ngram_cols, discounted_cols, absent=0.0
            ),
        )
        context_tables.insert(
            0,
            _Table.collect(
                by_context.where(is_frequent), ngram_cols[:-1], sum_cols, absent=1.0
            ),
        )
    pooled = _Table.collect(counts, word_cols[-1:], ["shared"], absent=0.0)
    backoff = _Table(pooled.keys, (pooled.rows + 1) / (pooled.rows + 1).sum())
    return ClassModels(families, backoff, ngram_tables, context_tables)
