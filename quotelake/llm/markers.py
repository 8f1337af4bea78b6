"""Log-odds scoring of toxicity markers, and detection of the word families they belong to.

An insult has many inflected forms, each too rare to learn and most of them never labelled. Words that start with
a marker stem are therefore counted as a single token, as in a class-based n-gram model (Brown et al., 1992).
Within a family, each form is equally likely in both classes, so that term cancels out of the likelihood ratio.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import aliased_exprs, sum_columns
from quotelake.llm.batches import (
    Batches,
    binary_array,
    sizes_to_offsets,
    map_batches,
    concat_ranges,
    split_text_batches,
)
from quotelake.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    sliding_uint64,
    hash_ranges,
    hash_sequences,
)
from quotelake.sources.location import Location, materialize

CLASSES = ("toxic", "ordinary")

# Prior probability that a term is a marker, and how many times more likely a marker is in toxic text.
_MARKER_PRIOR = 0.01
_MARKER_ODDS = 100

# Prior probability that a stem defines a marker family, and the expected fraction of markers in such a family.
_FAMILY_PRIOR = 0.0001
_FAMILY_PURITY = 0.7

# Stem length limits in characters. A stem must also occur in at least two toxic texts.
_SHORTEST_STEM, _LONGEST_STEM = 3, 12


def toxic_share(counts: DataFrame) -> float:
    """Return the smoothed ratio of the ``toxic`` total to the combined ``toxic`` and ``ordinary`` total."""
    toxic, ordinary = (
        total or 0 for total in counts.agg(*sum_columns(CLASSES)).first()
    )
    return (toxic + 1) / (toxic + ordinary + 2)


def marker_log_odds(
    toxic: str, ordinary: str, base_rate: float, prior: float | None = None
) -> str:
    """Build SQL for the log odds that a term is a marker. ``base_rate`` is the toxic fraction of all counts."""
    marker_rate = _MARKER_ODDS * base_rate / (_MARKER_ODDS * base_rate + 1 - base_rate)
    prior = prior or _MARKER_PRIOR
    return (
        f"{math.log(prior / (1 - prior))}D + ({toxic}) * {math.log(marker_rate / base_rate)}D"
        f" + ({ordinary}) * {math.log((1 - marker_rate) / (1 - base_rate))}D"
    )


def _word_prefixes(uint64_view: np.ndarray, words: Words) -> np.ndarray:
    """Return the first ``_SHORTEST_STEM`` bytes of each word as an integer."""
    return uint64_view[words.starts] & (256**_SHORTEST_STEM - 1)


@dataclass(frozen=True)
class WordFamilies:
    """Stemming lookup tables: stem hashes, exception hashes, stem prefixes and ascending stem lengths in bytes."""

    stems: np.ndarray
    exceptions: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, stems: Sequence[str], exceptions: Sequence[str] = ()) -> "WordFamilies":
        stems, exceptions = (
            Words.split(pa.array(words, pa.string())) for words in (stems, exceptions)
        )
        prefixes = _word_prefixes(sliding_uint64(stems.folded), stems)
        return cls(
            stems.hashes(),
            exceptions.hashes(),
            np.unique(prefixes),
            np.unique(stems.ends - stems.starts),
        )

    def shorten(self, words: Words) -> Words:
        """Truncate each word to its longest matching stem, leaving exceptions unchanged."""
        uint64_view = sliding_uint64(words.folded)
        ends = words.ends.copy()
        lengths = words.ends - words.starts
        candidates = np.flatnonzero(
            np.isin(_word_prefixes(uint64_view, words), self.heads)
        )
        candidates = candidates[
            ~np.isin(
                hash_ranges(uint64_view, words.starts[candidates], lengths[candidates]),
                self.exceptions,
            )
        ]
        for length in self.lengths:
            candidates = candidates[lengths[candidates] >= length]
            prefix_hashes = hash_ranges(
                uint64_view, words.starts[candidates], np.full(len(candidates), length)
            )
            matches = candidates[np.isin(prefix_hashes, self.stems)]
            ends[matches] = words.starts[matches] + length
        return replace(words, ends=ends)


def _distinct_words(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        words = Words.split(batch["text"], PUNCTUATION_SPLIT_TABLE)
        rows = np.repeat(np.arange(len(batch)), words.counts)
        _, first_indices = np.unique(
            hash_sequences([rows, words.hashes()]), return_index=True
        )
        starts = words.starts[first_indices]
        lengths = (words.ends - words.starts)[first_indices]
        word_bytes = binary_array(
            np.frombuffer(words.folded, np.uint8)[concat_ranges(starts, lengths)],
            sizes_to_offsets(lengths),
        )
        yield pa.record_batch(
            {
                "word": word_bytes,
                "toxic_text": batch["toxic_text"].take(rows[first_indices]),
            }
        )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Return each ``word``'s document frequency per class, and the min and max hash of the toxic texts containing it."""
    texts = examples.selectExpr("text", "IF(toxic, xxhash64(text), NULL) AS toxic_text")
    occurrences = map_batches(texts, _distinct_words, "word binary, toxic_text long")
    return occurrences.groupBy(
        *aliased_exprs(word="make_valid_utf8(CAST(word AS STRING))")
    ).agg(
        *aliased_exprs(
            toxic="count(toxic_text)",
            ordinary="count_if(toxic_text IS NULL)",
            first_text="min(toxic_text)",
            last_text="max(toxic_text)",
        )
    )


def find_word_families(examples: DataFrame, scratch: Location) -> WordFamilies:
    """Find toxic word families in ``examples``, a bounded sample with ``text`` and ``toxic`` columns.

    Each word contributes bounded evidence for or against its stems, so a single insult can't create a family and a
    single frequent benign word can't rule one out. The benign word is recorded as an exception instead.
    """
    counts = materialize(_count_document_frequencies(examples), "words", scratch)
    base_rate = toxic_share(counts)
    marker_prob = f"1 / (1 + exp(-({marker_log_odds('toxic', 'ordinary', base_rate)})))"
    evidence = f"ln(marks * {_FAMILY_PURITY / _MARKER_PRIOR}D + (1 - marks) * {1 - _FAMILY_PURITY}D)"
    # Words seen only once in ordinary text stay in the family as a proxy for unseen words.
    is_exception = (
        f"{marker_log_odds('toxic', 'ordinary - 1', base_rate, _FAMILY_PURITY)} < 0"
    )
    word_stems = (
        counts.filter(F.length("word") >= _SHORTEST_STEM)
        .selectExpr("*", f"{marker_prob} AS marks")
        .selectExpr(
            "*",
            f"explode(sequence({_SHORTEST_STEM}, least(length(word), {_LONGEST_STEM}))) AS size",
        )
        .withColumn("stem", F.expr("left(word, size)"))
    )
    is_marker_stem = f"sum({evidence}) > {-math.log(_FAMILY_PRIOR)}D AND min(first_text) < max(last_text)"
    classified_stems = word_stems.groupBy("stem").agg(
        *aliased_exprs(is_marking=is_marker_stem)
    )
    stems = classified_stems.filter("is_marking").toArrow()["stem"].to_pylist()
    exceptions = (
        word_stems.filter(is_exception).filter(F.col("stem").isin(stems)).select("word")
    )
    return WordFamilies.of(stems, exceptions.toArrow()["word"].to_pylist())
