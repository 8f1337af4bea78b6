"""Deduplicate long substrings across a corpus, using suffix arrays that each fit in one task.

A window is the ``length`` bytes starting at a position. Its anchor is its minimizer: the shorter substring that
ranks first in a fixed random order. Equal windows therefore have equal anchors, and adjacent windows usually share
one. A run of windows with the same anchor is a segment. Segments whose anchor occurs only once can't contain
duplicates, so their text is not shuffled. The rest are partitioned by anchor, and the longest previous factors in
the suffix array of their windows identify those with an earlier occurrence.

Hot anchors are salted to spread their segments over several tasks. Only the first occurrences found by each task
go on to another pass, which repartitions them by longer anchors.
"""

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import aliased_exprs, sum_columns
from quotelake.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    map_groups,
    chunk_by_size,
    concat_ranges,
    raw_bytes,
    find_run_offsets,
    split_text_batches,
)
from quotelake.llm.documents import deduplicate_texts, with_spans
from quotelake.llm.suffix_arrays import (
    longest_next_factors,
    longest_previous_factors,
    sort_suffixes,
)
from quotelake.llm.words import GOLDEN_GAMMA, sliding_uint64, hash_ranges
from quotelake.operators.joins import salted_lookup, size_aware_lookup
from quotelake.sources.location import Location, materialize, temporary_scratch
from quotelake.sources.tables import union_all

# Anchors with more windows than this are salted.
WINDOWS_PER_SALT = 2**17

_WINDOWS_PER_SUFFIX_ARRAY = 2**13
_BYTES_PER_BUCKET = 2 * 2**20
_CHUNK_BYTES = 2**17
_POSITION_MASK = np.uint64(2**32 - 1)

_CHUNKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "text": pa.binary()}
)
_SEGMENTS_SCHEMA = (
    "anchor long, doc_id long, start long, windows long, occurrences long"
)
_DUPLICATE_SPANS_SCHEMA = "doc_id long, start long, end long, text binary"


def _slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    data = data.tobytes()
    return pa.array(
        [
            data[offset : offset + size]
            for offset, size in zip(starts.tolist(), sizes.tolist())
        ],
        pa.binary(),
    )


def _split_into_chunks(batches: Batches, length: int) -> Batches:
    """Yield bounded chunks covering the windows in ``spans``. ``start`` is the document offset of each ``text``."""
    for batch in split_text_batches(batches):
        rows = [
            {
                "doc_id": row["doc_id"],
                "start": row["start"] + offset,
                "text": row["text"][offset : end + length - 1],
            }
            for row in batch.to_pylist()
            for span in row["spans"]
            for offset in range(span["start"], span["end"], _CHUNK_BYTES)
            for end in [min(offset + _CHUNK_BYTES, span["end"])]
        ]
        yield from split_text_batches(
            [pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)], _CHUNK_BYTES
        )


def _split_by_anchor(
    chunks: pa.RecordBatch, length: int, anchor_length: int, with_text: bool
) -> pa.RecordBatch:
    """Split chunks into segments. In periodic text, one segment covers several ``occurrences`` of its anchor."""
    data, bounds = raw_bytes(chunks["text"])
    uint64_view = sliding_uint64(data.tobytes())
    ranks = uint64_view * (GOLDEN_GAMMA << np.uint64(8 * max(8 - anchor_length, 0)))
    ranks &= ~_POSITION_MASK
    ranks |= np.arange(len(data), dtype=np.uint64)
    candidate_count = length - anchor_length + 1
    covered = 1
    while step := min(covered, candidate_count - covered):
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered = covered + step

    split_points = np.union1d(
        np.flatnonzero(ranks[1:] != ranks[:-1]) + 1,
        [bounds[:-1], bounds[1:] - length + 1],
    )
    rows = np.searchsorted(bounds, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] + length <= bounds[rows + 1]
    starts = split_points[:-1][in_bounds]
    window_counts = np.diff(split_points)[in_bounds]
    rows = rows[in_bounds]
    anchor_starts = (ranks[starts] & _POSITION_MASK).view(np.int64)
    anchors = hash_ranges(
        uint64_view, anchor_starts, np.full(len(anchor_starts), anchor_length)
    ).view(np.int64)

    runs = find_run_offsets(rows, anchors, (starts - bounds[rows]) // length)
    starts = starts[runs[:-1]]
    window_counts = np.add.reduceat(window_counts, runs[:-1])
    rows = rows[runs[:-1]]
    segments = {
        "anchor": anchors[runs[:-1]],
        "doc_id": chunks["doc_id"].to_numpy()[rows],
        "start": chunks["start"].to_numpy()[rows] + starts - bounds[rows],
        "windows": window_counts,
        "occurrences": np.diff(runs),
    }
    return pa.record_batch(
        segments
        | (
            {"text": _slice_bytes(data, starts, window_counts + length - 1)}
            if with_text
            else {}
        )
    )


def _build_segments(
    regions: DataFrame, length: int, anchor_length: int, with_text: bool = True
) -> DataFrame:
    def segment_batches(batches: Batches) -> Batches:
        return (
            _split_by_anchor(chunks, length, anchor_length, with_text)
            for chunks in _split_into_chunks(batches, length)
        )

    return map_batches(
        regions,
        segment_batches,
        _SEGMENTS_SCHEMA + (", text binary" if with_text else ""),
    )


def _with_full_span(texts: DataFrame, length: int) -> DataFrame:
    return texts.selectExpr(
        "*", f"array(struct(0L AS start, length(text) - {length - 1}L AS end)) AS spans"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per document."""
    window_prefix = (
        "PARTITION BY doc_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.selectExpr(
            "doc_id",
            "start",
            "end",
            f"max(end) OVER ({window_prefix} 1 PRECEDING) AS reached",
        )
        .selectExpr(
            "*", f"count_if(start > reached) OVER ({window_prefix} CURRENT ROW) AS gaps"
        )
        .groupBy("doc_id", "gaps")
        .agg(*aliased_exprs(span="struct(min(start) AS start, max(end) AS end)"))
        .groupBy("doc_id")
        .agg(*aliased_exprs(spans="sort_array(collect_list(span))"))
    )


def _find_duplicate_spans(
    pieces: pa.Table, length: int, keep_first: bool
) -> Iterator[pa.Table]:
    """Yield the byte spans to remove from the segments, then first occurrences under salted anchors with their ``text``."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, bounds = raw_bytes(pieces["text"].combine_chunks())
    window_counts = pieces["windows"].to_numpy()
    starts = concat_ranges(bounds[:-1], window_counts)
    rows = np.repeat(np.arange(len(pieces)), window_counts)
    suffix_array, lcp = sort_suffixes(data, starts, length)

    def build_spans(window_mask: np.ndarray, with_text: bool) -> pa.Table:
        runs = find_run_offsets(rows, window_mask)
        run_mask = window_mask[runs[:-1]]
        run_starts = runs[:-1][run_mask]
        sizes = np.diff(runs)[run_mask] + length - 1
        start = (
            pieces["start"].to_numpy()[rows[run_starts]]
            + starts[run_starts]
            - bounds[rows[run_starts]]
        )
        text = (
            _slice_bytes(data, starts[run_starts], sizes)
            if with_text
            else pa.nulls(len(run_starts), pa.binary())
        )
        doc_ids = pieces["doc_id"].to_numpy()[rows[run_starts]]
        return pa.table(
            {"doc_id": doc_ids, "start": start, "end": start + sizes, "text": text}
        )

    has_earlier_copy = longest_previous_factors(suffix_array, lcp, length) > 0
    yield build_spans(
        (
            has_earlier_copy
            if keep_first
            else has_earlier_copy
            | (longest_next_factors(suffix_array, lcp, length) > 0)
        ),
        False,
    )
    if (is_salted := pieces["salts"].to_numpy() > 1).any():
        yield build_spans(~has_earlier_copy & is_salted[rows], True)


def _find_duplicates_by_bucket(
    pieces: DataFrame,
    anchor_counts: DataFrame,
    length: int,
    keep_first: bool,
    scratch: Location,
) -> DataFrame:
    """Bucket segments using the materialized ``anchor_counts`` and run :func:`_find_duplicate_spans` on each bucket."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.take(pc.sort_indices(bucket["part"]))
        bounds = find_run_offsets(bucket["part"].to_numpy())
        sizes = np.diff(sizes_to_offsets(bucket["windows"].to_numpy())[bounds])
        groups = (
            bucket[bounds[chunk.start] : bounds[chunk.stop]]
            for chunk in chunk_by_size(sizes, _WINDOWS_PER_SUFFIX_ARRAY)
        )
        span_tables = (
            table
            for group in groups
            for table in _find_duplicate_spans(group, length, keep_first)
        )
        return pa.concat_tables(span_tables).combine_chunks()

    is_hot = f"windows > {WINDOWS_PER_SALT}"
    hot_count, total_bytes = anchor_counts.selectExpr(
        f"count_if({is_hot})", f"sum(windows + pieces * {length})"
    ).first()
    hot_anchors = anchor_counts.filter(is_hot).selectExpr(
        "anchor", f"ceil(windows / {WINDOWS_PER_SALT}) AS salts"
    )
    bucketed = (
        size_aware_lookup(pieces, hot_anchors, "anchor", hot_count, "left")
        .fillna(1, ["salts"])
        .selectExpr(
            "xxhash64(anchor, pmod(xxhash64(doc_id, start), salts)) AS part",
            "* EXCEPT (anchor, occurrences)",
        )
        .selectExpr(
            "*", f"pmod(part, {(total_bytes or 0) // _BYTES_PER_BUCKET + 1}) AS bucket"
        )
    )
    return materialize(
        map_groups(bucketed, "bucket", process_bucket, _DUPLICATE_SPANS_SCHEMA),
        "verdicts",
        scratch,
    )


def _count_anchors(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("anchor").agg(
        *sum_columns(["windows", "occurrences"]), *aliased_exprs(pieces="count(*)")
    )


def _compute_removal_spans(
    texts: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    anchor_lengths = chain([-(-length // 5), -(-3 * length // 4)], repeat(length))
    texts = texts.withColumn("start", F.lit(0).cast("long"))
    anchor_length = next(anchor_lengths)
    with temporary_scratch(texts.sparkSession, "repeats") as scratch:
        segments = materialize(
            _build_segments(
                _with_full_span(texts, length), length, anchor_length, with_text=False
            ),
            "pieces",
            scratch,
        )
        anchor_counts = materialize(
            _count_anchors(segments).filter("occurrences > 1"), "anchors", scratch
        )
        candidates = salted_lookup(
            segments,
            anchor_counts.select("anchor"),
            "anchor",
            anchor_counts,
            "left_semi",
            "doc_id",
            "pieces",
        )
        regions = materialize(
            _merge_spans(candidates.selectExpr("*", "start + windows AS end")),
            "regions",
            scratch,
        )
        segments = _build_segments(
            with_spans(texts, regions).filter("spans IS NOT NULL"),
            length,
            anchor_length,
        )

        removal_spans = []
        while True:
            results = _find_duplicates_by_bucket(
                segments, anchor_counts, length, keep_first, scratch
            )
            removal_spans.append(results.filter("text IS NULL"))
            unresolved = results.filter("text IS NOT NULL").drop("end")
            if unresolved.isEmpty():
                return materialize(
                    _merge_spans(union_all(removal_spans)), "repeated-spans"
                )
            segments = materialize(
                _build_segments(
                    _with_full_span(unresolved, length), length, next(anchor_lengths)
                ),
                "pieces",
                scratch,
            )
            anchor_counts = materialize(_count_anchors(segments), "anchors", scratch)


def remove_repeats(
    docs: DataFrame, length: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs at an earlier position.

    Positions are ordered by ``doc_id`` and offset. With ``keep_first=False`` the first occurrence is removed too.
    Occurrences may be in the same document and may overlap, but never cross documents. All matching is done against
    the original input.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (start, exclusive end), the ``kept`` bytes, and
    their decoded ``text``, with U+FFFD replacing any partial character. A null or empty text has zero bytes. Rows with
    a null ``doc_id`` are dropped, duplicate ``doc_id`` values keep the maximum text, and empty input returns no rows.
    """
    texts = deduplicate_texts(docs).withColumn("text", F.col("text").cast("binary"))
    retained_bounds = (
        "concat(array(0L), spans.end), concat(spans.start, array(n_bytes))"
    )
    retained_parts = f"zip_with({retained_bounds}, (first, end) -> CAST(substring(text, first + 1, end - first) AS STRING))"
    return (
        with_spans(texts, _compute_removal_spans(texts, length, keep_first))
        .selectExpr(
            "doc_id",
            "text",
            "CAST(length(text) AS LONG) AS n_bytes",
            "coalesce(spans, array()) AS spans",
        )
        .selectExpr(
            "doc_id",
            "n_bytes",
            "spans",
            f"CAST(array_join({retained_parts}, '') AS BINARY) AS kept",
        )
        .withColumn("text", F.expr("make_valid_utf8(CAST(kept AS STRING))"))
    )
