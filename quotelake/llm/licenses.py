"""Detect license texts, notices and names by template matching."""

from collections import defaultdict
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quotelake.llm.batches import Batches, map_batches, split_text_batches
from quotelake.llm.documents import select_texts
from quotelake.llm.token_automaton import TokenAutomaton
from quotelake.llm.words import PUNCTUATION_SPLIT_TABLE, Words, hash_sequences

# A match with this many mandatory words scores 0.5.
_HALF_SCORE_WORDS = 4

_MATCHES = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "mandatory": pa.int32(),
        }
    )
)


class Template(NamedTuple):
    """A pattern for the license ``label``, in template markup. ``kind`` is ``name``, ``notice`` or ``text``."""

    label: str
    kind: str
    markup: str


NAMES = (
    Template("mit", "name", "MIT License"),
    Template("apache", "name", "Apache License"),
    Template("gpl", "name", "General Public License"),
)


def standard_templates() -> list[Template]:
    """Return the name-only templates and one template per ``<label>.<kind>.txt`` file in ``license_templates``."""
    files = sorted(
        resources.files(__package__).joinpath("license_templates").iterdir(),
        key=lambda file: file.name,
    )
    return [
        *NAMES,
        *(
            Template(*file.name.split(".")[:2], file.read_text(encoding="utf-8"))
            for file in files
        ),
    ]


class _TemplateMatcher:
    """Matcher that runs each template's automaton only where one of its leading bigrams occurs."""

    def __init__(self, templates: Sequence[Template]):
        self._by_opening = defaultdict(list)
        for template in templates:
            automaton = TokenAutomaton(template.markup)
            hashes = Words.split(
                pa.array([b" ".join(bigram) for bigram in automaton.openings()])
            ).hashes()
            for bigram_hash in hash_sequences([hashes[0::2], hashes[1::2]]).tolist():
                self._by_opening[bigram_hash].append((template, automaton))

    def matches(self, words: Words) -> list[list[tuple]]:
        hashes = words.hashes()
        bigram_hashes = hash_sequences([hashes[:-1], hashes[1:]])
        starts = np.flatnonzero(
            pc.is_in(bigram_hashes, pa.array(list(self._by_opening), pa.uint64()))
        )
        bounds = words.bounds.tolist()
        matches_by_doc = [[] for _ in words.counts]
        last_match_end = defaultdict(int)
        for start, doc_index in zip(
            starts.tolist(), (np.searchsorted(bounds, starts, "right") - 1).tolist()
        ):
            for template, automaton in self._by_opening[int(bigram_hashes[start])]:
                if start < last_match_end[automaton]:
                    continue
                if length := automaton.longest_match(
                    words[i] for i in range(start, bounds[doc_index + 1])
                ):
                    last_match_end[automaton] = start + length
                    span = start - bounds[doc_index], start - bounds[doc_index] + length
                    matches_by_doc[doc_index].append(
                        (
                            template.label,
                            template.kind,
                            *span,
                            automaton.mandatory_words,
                        )
                    )
        return matches_by_doc


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Match each document's full text against license templates, in one pass without a shuffle.

    A span matches if it contains the template's mandatory words verbatim. Words are runs of letters, digits
    and non-ASCII characters. Matches of one template are leftmost-longest and non-overlapping; matches of
    different templates may overlap.

    Returns ``doc_id``, ``n_words``, ``matches`` (label, kind, zero-based start and end word offsets, mandatory
    word count), their sorted distinct ``labels``, and a ``score`` in [0, 1) that increases with the largest
    mandatory word count matched. Each input row produces one output row, even with a null or duplicate
    ``doc_id``. Null or empty text has no words and no matches, and empty input returns no rows.
    """
    matcher = _TemplateMatcher(standard_templates() if templates is None else templates)

    def match_templates(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            words = Words.split(batch["text"], PUNCTUATION_SPLIT_TABLE)
            matches = pa.array(matcher.matches(words), _MATCHES)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": words.counts, "matches": matches}
            )

    schema = (
        f"doc_id long, n_words long, matches {from_arrow_type(_MATCHES).simpleString()}"
    )
    max_mandatory = F.coalesce(F.array_max("matches.mandatory"), F.lit(0))
    return map_batches(select_texts(docs), match_templates, schema).withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": max_mandatory / (max_mandatory + _HALF_SCORE_WORDS),
        }
    )
