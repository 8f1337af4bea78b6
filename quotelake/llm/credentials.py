"""Detect and redact secrets, distinguishing live credentials from widely copied examples."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.functions.columns import aliased_exprs
from quotelake.llm.batches import Batches, map_batches, split_text_batches
from quotelake.llm.documents import quoted_columns, deduplicate_by_key, with_spans
from quotelake.operators.joins import salted_lookup
from quotelake.sources.location import materialize, temporary_scratch


class Detector(NamedTuple):
    """A secret detection rule whose pattern must be valid in both ``re`` and RE2.

    The secret is capture group ``group``. Values shorter than ``least_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


# General-purpose secret patterns.
GENERIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of specific credential types.
FORMAT_DETECTORS = (
    Detector("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Detector("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    Detector("stripe", r"\b[sr]k_live_[A-Za-z0-9]{20,}"),
    Detector("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Detector(
        "jwt", r"\beyJ[A-Za-z0-9_-]{10,500}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{16,}"
    ),
    Detector("bearer", r"\bBearer ([A-Za-z0-9+/_.=-]{24,})", 1),
    Detector("url", r"://[A-Za-z0-9_.%-]+:([A-Za-z0-9_.%!$*+=~-]{6,})@", 1),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/= \r\n]{40,})-----END",
        1,
    ),
)

DETECTORS = (*GENERIC_DETECTORS, *FORMAT_DETECTORS)

# Substrings that identify a value as a placeholder.
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}", re.IGNORECASE
)
_MIN_ENTROPY_BITS_PER_CHAR = 2.0

_CANDIDATES = pa.schema(
    {
        "doc_id": pa.int64(),
        "repository": pa.string(),
        "owner": pa.string(),
        "start": pa.int64(),
        "detector": pa.int32(),
        "kind": pa.string(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "value_end": pa.int64(),
        "value_sha256": pa.string(),
        "looks_live": pa.bool_(),
    }
)


def _is_plausible_secret(value: str) -> bool:
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return entropy >= _MIN_ENTROPY_BITS_PER_CHAR and not _PLACEHOLDER.search(value)


def _detect_secrets(text: str, detectors: Sequence[Detector]) -> Iterator[dict]:
    for index, detector in enumerate(detectors):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value = match[detector.group]
            if len(value) >= detector.least_length:
                yield {
                    "start": match.start(),
                    "detector": index,
                    "kind": detector.kind,
                    "end": match.end(),
                    "value_start": match.start(detector.group),
                    "value_end": match.end(detector.group),
                    "value_sha256": hashlib.sha256(value.encode()).hexdigest(),
                    "looks_live": _is_plausible_secret(value),
                }


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match, prefiltering texts in one linear scan so that few reach the individual detectors."""
    combined_pattern = "|".join(f"(?:{detector.pattern})" for detector in detectors)

    def detect_candidates(batches: Batches) -> Batches:
        prefiltered = (
            batch.filter(pc.match_substring_regex(batch["text"], combined_pattern))
            for batch in batches
        )
        for batch in split_text_batches(prefiltered):
            matches = [
                doc | match
                for doc in batch.to_pylist()
                for match in _detect_secrets(doc["text"], detectors)
            ]
            yield pa.RecordBatch.from_pylist(matches, _CANDIDATES)

    return map_batches(docs, detect_candidates, from_arrow_schema(_CANDIDATES).toDDL())


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value. Every step aggregates map-side before shuffling."""
    occurrences = candidates.select("value_sha256", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("value_sha256", "owner").count()
    return by_owner.groupBy("value_sha256").agg(
        *aliased_exprs(n_repositories="sum(count)", n_owners="count(*)")
    )


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Scan each document's full text for candidate secrets and classify them by how widely they occur in the corpus.

    ``repository`` and ``owner`` are SQL expressions over ``docs``; by default each document is a repository
    owned by its source. Secret values are hashed before leaving the task. A finding's ``verdict`` is

    * ``example`` if its value occurs across at least ``min_example_owners`` owners and
      ``min_example_repositories`` repositories;
    * otherwise ``placeholder`` if the value has low entropy or matches a placeholder pattern;
    * otherwise ``live``.

    Returns ``doc_id`` and its ``findings``, ordered by start and then detector. Each detector's matches are
    leftmost and non-overlapping. Offsets are in code points, with exclusive ends. Null or empty text has no
    findings. Null owners count as one owner, and null repositories as one repository. Rows with a null ``doc_id``
    are dropped, duplicate ids keep the lexicographically greatest text, and empty input returns no rows.
    """
    docs = deduplicate_by_key(
        docs.select(
            *aliased_exprs(
                doc_id="CAST(doc_id AS LONG)",
                text="CAST(text AS STRING)",
                repository=f"CAST({repository} AS STRING)",
                owner=f"CAST({owner} AS STRING)",
            )
        )
    )
    verdict_expr = f"""
        CASE WHEN n_owners >= {min_example_owners} AND n_repositories >= {min_example_repositories} THEN 'example'
             WHEN looks_live THEN 'live' ELSE 'placeholder' END"""
    finding_expr = f"""struct(start, detector, kind, end, value_start, value_end, value_sha256,
                         n_repositories, n_owners, {verdict_expr} AS verdict)"""
    with temporary_scratch(docs.sparkSession, "secrets") as scratch:
        candidates = materialize(
            _find_candidates(docs, detectors), "candidates", scratch
        )
        with_counts = salted_lookup(
            candidates,
            _count_repositories_and_owners(candidates),
            "value_sha256",
            candidates,
            spread="doc_id",
        )
        findings = with_counts.groupBy("doc_id").agg(
            *aliased_exprs(findings=f"sort_array(collect_list({finding_expr}))")
        )
        findings = materialize(findings, "findings")
    return docs.join(findings, "doc_id", "left").selectExpr(
        "doc_id", "coalesce(findings, array()) AS findings"
    )


def redact_secrets(
    docs: DataFrame, scan_results: DataFrame, marker: str = "<SECRET>"
) -> DataFrame:
    """Replace each live secret that :func:`scan_secrets` found in ``docs`` with ``marker``.

    Overlapping secrets share one marker. If present, ``n_chars`` is recomputed for redacted rows. All rows,
    other columns and null texts are preserved. ``docs`` must have only one distinct text per ``doc_id``.
    """

    def redact(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["value_start"] >= cursor:
                parts += [text[cursor : span["value_start"]], marker]
            cursor = max(cursor, span["value_end"])
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and redact(text, doc_spans) for text, doc_spans in rows], pa.string()
        )

    # Make the temporary name longer than any existing column name to avoid collisions.
    spans_column = "live" + "_" * max(map(len, docs.columns))
    spans_expr = "transform(filter(findings, f -> f.verdict = 'live'), f -> struct(f.value_start, f.value_end))"
    live_spans = scan_results.select(
        "doc_id", F.sort_array(F.expr(spans_expr)).alias(spans_column)
    ).where(F.size(spans_column) > 0)
    spans, text = F.col(spans_column), F.col("text")
    redacted_text = F.coalesce(
        redact_batch(F.when(spans.isNotNull(), text), spans), text
    )
    redacted = with_spans(docs, materialize(live_spans, "live-secrets")).withColumn(
        "text", redacted_text
    )
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn(
            "n_chars",
            F.when(spans.isNull(), F.col("n_chars")).otherwise(F.length(text)),
        )
    return redacted.select(quoted_columns(docs))
