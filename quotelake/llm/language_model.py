"""A hidden Markov language model, trained on a full corpus with Baum-Welch.

Text is split on ASCII whitespace, with A-Z lower-cased and an end token appended. Tokens are identified by
64-bit hashes. The most frequent tokens each get a dedicated symbol. All others map to one shared symbol,
within which a token's probability is its relative frequency with add-one smoothing.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import aliased_exprs, sum_columns
from quotelake.llm.batches import (
    Batches,
    binary_array,
    sizes_to_offsets,
    map_batches,
    concat_ranges,
    raw_bytes,
    split_text_batches,
)
from quotelake.llm.documents import deduplicate_texts
from quotelake.llm.hidden_markov import (
    NEIGHBOUR_GROUPS,
    HiddenMarkovModel,
    neighbour_counts,
)
from quotelake.llm.words import Words, hash_sequences
from quotelake.operators.joins import salted_lookup
from quotelake.sources.location import materialize, temporary_scratch

# Maximum number of token counts to broadcast. The remaining counts are looked up with a join.
MOST_COMMON_TOKENS = 2**19

_BATCH_TEXT_BYTES = 8 * 2**20
_SYMBOL_DTYPE = np.dtype(np.uint16)
_SYMBOLS_PER_BATCH = 2**17

# Training splits each text into chunks of this many tokens to bound the memory needed by the backward pass.
_CHUNK_TOKENS = 256


@dataclass(frozen=True)
class _CommonTokens:
    """The most frequent tokens, sorted by descending ``counts``. The first ``own_symbols`` have dedicated symbols."""

    tokens: pd.Index
    counts: np.ndarray
    own_symbols: int

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's frequency rank, or ``len(self.tokens)`` for uncommon tokens."""
        ranks = self.tokens.get_indexer(tokens)
        return np.where(ranks < 0, len(self.tokens), ranks)


@dataclass(frozen=True)
class Vocabulary:
    """The materialized ``count`` per ``token``, the broadcast common tokens, and total and distinct token counts."""

    counts: DataFrame
    common: Broadcast
    token_count: int
    distinct_count: int

    def symbol_counts(self) -> np.ndarray:
        """Return add-one smoothed symbol counts. The shared symbol is last and includes one for unknown tokens."""
        dedicated_counts = self.common.value.counts[: self.common.value.own_symbols] + 1
        return np.append(
            dedicated_counts,
            self.token_count + self.distinct_count + 1 - dedicated_counts.sum(),
        )


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    states: HiddenMarkovModel


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each batch's document ids, flattened token hashes, and document offsets into those hashes."""
    for batch in split_text_batches(batches, _BATCH_TEXT_BYTES):
        parts = [
            Words.split(part["text"]).padded_hashes(after=1)
            for part in split_text_batches([batch])
        ]
        tokens = np.concatenate([tokens for tokens, _ in parts]).view(np.int64)
        yield batch["doc_id"], tokens, sizes_to_offsets(
            np.concatenate([np.diff(bounds) for _, bounds in parts])
        )


def _count_tokens(batches: Batches) -> Batches:
    for _, tokens, _ in _tokenize_batches(batches):
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "count"]
        )


def _build_vocabulary(texts: DataFrame, symbols: int) -> Vocabulary:
    counts = (
        map_batches(texts, _count_tokens, "token long, count long")
        .groupBy("token")
        .agg(*sum_columns(["count"]))
    )
    counts = materialize(counts, "vocabulary")
    histogram = counts.groupBy(*aliased_exprs(band="floor(16 * log2(count))"))
    histogram = histogram.agg(
        *aliased_exprs(least="min(count)", tokens="sum(count)", distinct="count(*)")
    ).toPandas()
    histogram = histogram.sort_values("band", ascending=False)
    min_count = min(
        histogram["least"][histogram["distinct"].cumsum() <= MOST_COMMON_TOKENS],
        default=math.inf,
    )
    common = counts.where(F.col("count") >= min_count).toArrow()
    common = common.sort_by([("count", "descending"), ("token", "ascending")])
    common = _CommonTokens(
        pd.Index(common["token"].to_numpy()),
        common["count"].to_numpy(),
        min(symbols, len(common)),
    )
    broadcast = texts.sparkSession.sparkContext.broadcast(common)
    return Vocabulary(
        counts,
        broadcast,
        int(histogram["tokens"].sum()),
        int(histogram["distinct"].sum()),
    )


def _encode_chunks(texts: DataFrame, common: Broadcast, folds: int) -> DataFrame:
    """Encode each text as chunks of ``symbols`` and assign each chunk to a ``fold`` by hash."""

    def encode_batches(batches: Batches) -> Batches:
        for doc_ids, tokens, bounds in _tokenize_batches(batches):
            symbols = np.minimum(
                common.value.ranks(tokens), common.value.own_symbols
            ).astype(_SYMBOL_DTYPE)
            chunk_counts = -(-np.diff(bounds) // _CHUNK_TOKENS)
            chunk_indices = concat_ranges(0 * chunk_counts, chunk_counts)
            chunk_bounds = np.append(
                np.repeat(bounds[:-1], chunk_counts) + _CHUNK_TOKENS * chunk_indices,
                len(symbols),
            )
            fold = (
                hash_sequences(
                    [np.repeat(doc_ids.to_numpy(), chunk_counts), chunk_indices]
                )
                % folds
            )
            yield pa.record_batch(
                {
                    "symbols": binary_array(symbols, chunk_bounds),
                    "fold": fold.astype(np.int32),
                }
            )

    return map_batches(texts, encode_batches, "symbols binary, fold int")


def _aggregate_count_matrices(
    chunks: DataFrame,
    count: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count`` to batches of chunks and sum the matrices, first within each task, then by row across tasks."""
    columns = [f"column_{i}" for i in range(shape[1])]

    def compute_partial_counts(batches: Batches) -> Batches:
        counts = np.zeros(shape)
        for batch in split_text_batches(
            batches, _SYMBOLS_PER_BATCH * _SYMBOL_DTYPE.itemsize, "symbols"
        ):
            data, bounds = raw_bytes(batch["symbols"])
            counts += count(data.view(_SYMBOL_DTYPE), bounds // _SYMBOL_DTYPE.itemsize)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *columns]
        )

    schema = ", ".join(["row long", *(f"{column} double" for column in columns)])
    partial_counts = map_batches(
        chunks.select("symbols"), compute_partial_counts, schema
    )
    totals = partial_counts.groupBy("row").agg(*sum_columns(columns)).toArrow()
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.stack(
        [totals[column].to_numpy() for column in columns], axis=1
    )
    return counts


def train_language_model(
    docs: DataFrame,
    states: int = 12,
    symbols: int = 2**14,
    folds: int = 6,
    passes: int = 1,
) -> LanguageModel:
    """Build a vocabulary and train an HMM with ``states`` hidden states on all tokens in ``docs``.

    The first pass splits the corpus into ``folds`` mini-batches and updates the model after each, which makes more
    progress than several full passes. It is followed by ``passes`` standard Baum-Welch iterations. Null or empty text
    yields only the end token. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the lexicographically
    greatest text. Empty input produces a model with an empty vocabulary that assigns probability 1 to every text.
    """
    if symbols > np.iinfo(_SYMBOL_DTYPE).max:
        raise ValueError(f"there can be at most {np.iinfo(_SYMBOL_DTYPE).max} symbols")
    texts = deduplicate_texts(docs)
    vocabulary = _build_vocabulary(texts, symbols)
    symbol_probs = vocabulary.symbol_counts() / vocabulary.symbol_counts().sum()
    with temporary_scratch(docs.sparkSession, "language-model") as scratch:
        chunks, chunks_path = (
            _encode_chunks(texts, vocabulary.common, folds),
            (scratch / "stretches").path,
        )
        chunks.write.partitionBy("fold").parquet(chunks_path)
        chunks = docs.sparkSession.read.schema(chunks.schema).parquet(chunks_path)
        count_neighbours = functools.partial(
            neighbour_counts, symbol_count=len(symbol_probs)
        )
        neighbours = _aggregate_count_matrices(
            chunks, count_neighbours, (len(symbol_probs), 2 * NEIGHBOUR_GROUPS)
        )
        model = HiddenMarkovModel.from_neighbours(neighbours, symbol_probs, states)
        counts = model.no_counts()
        for fold in range(folds):
            fold_chunks = chunks.where(F.col("fold") == fold)
            counts = counts / 2 + _aggregate_count_matrices(
                fold_chunks, model.expected_counts, counts.shape
            )
            model = (
                HiddenMarkovModel.from_counts(counts, symbol_probs)
                if counts.any()
                else model
            )
        for _ in range(passes):
            counts = _aggregate_count_matrices(
                chunks, model.expected_counts, counts.shape
            )
            model = HiddenMarkovModel.from_counts(counts, symbol_probs)
    return LanguageModel(vocabulary, model)


def _compute_partial_scores(
    texts: DataFrame, common: Broadcast, states: HiddenMarkovModel
) -> DataFrame:
    """Compute each text's map-side score terms and list the ``uncommon`` tokens whose counts require a join."""

    def score_batches(batches: Batches) -> Batches:
        log_counts = np.log10(np.append(common.value.counts, 0) + 1)
        n_dedicated = common.value.own_symbols
        for doc_ids, tokens, bounds in _tokenize_batches(batches):
            ranks = common.value.ranks(tokens)
            is_shared = ranks >= n_dedicated
            uncommon = np.flatnonzero(ranks == len(common.value.tokens))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": np.diff(bounds),
                    "n_sharing": np.add.reduceat(
                        is_shared, bounds[:-1], dtype=np.int64
                    ),
                    "log_counts": np.add.reduceat(log_counts[ranks], bounds[:-1]),
                    "sharing_log_counts": np.add.reduceat(
                        log_counts[ranks] * is_shared, bounds[:-1]
                    ),
                    "symbol_score": states.log10_likelihoods(
                        np.minimum(ranks, n_dedicated), bounds
                    ),
                    "uncommon": pa.ListArray.from_arrays(
                        np.searchsorted(uncommon, bounds), tokens[uncommon]
                    ),
                }
            )

    score_fields = "n_tokens long, n_sharing long, log_counts double, sharing_log_counts double, symbol_score double"
    return map_batches(
        texts, score_batches, f"doc_id long, {score_fields}, uncommon array<long>"
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the exact likelihood of each full text with the scaled forward algorithm.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities:
    ``unigram_score`` from add-one smoothed counts and ``score`` from the HMM. Null or empty text yields only the
    end token. Rows with a null ``doc_id`` are dropped, duplicate ids keep the lexicographically greatest text,
    and empty input returns no rows.
    """
    vocabulary = model.vocabulary
    partial_scores = materialize(
        _compute_partial_scores(
            deduplicate_texts(docs), vocabulary.common, model.states
        ),
        "likelihoods",
    )
    uncommon = partial_scores.selectExpr("doc_id", "explode(uncommon) AS token")
    uncommon_stats = (
        salted_lookup(uncommon, vocabulary.counts, "token", uncommon, spread="doc_id")
        .groupBy("doc_id")
        .agg(
            *aliased_exprs(
                n_fetched="count(*)", fetched_log_counts="sum(log10(count + 1))"
            )
        )
    )
    counts = vocabulary.symbol_counts()
    return (
        partial_scores.withColumn("uncommon", F.size("uncommon"))
        .join(uncommon_stats, "doc_id", "left")
        .fillna(0, ["n_fetched", "fetched_log_counts"])
        .select(
            "doc_id",
            "n_tokens",
            *aliased_exprs(
                n_known="n_tokens - uncommon + n_fetched",
                unigram_score=f"log_counts + fetched_log_counts - n_tokens * log10({counts.sum()})",
                score=f"symbol_score + sharing_log_counts + fetched_log_counts - n_sharing * log10({counts[-1]})",
            ),
        )
    )
