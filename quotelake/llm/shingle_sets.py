"""Represent documents as sets of word shingles, ordered by ascending document frequency."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from quotelake.functions.columns import aliased_exprs
from quotelake.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    map_cogroups,
    map_groups,
    concat_ranges,
    find_run_offsets,
    split_text_batches,
)
from quotelake.llm.parcels import PACKED_PAIRS_SCHEMA, Route, unpack_pairs
from quotelake.llm.words import Words, hash_sequences, mix64
from quotelake.operators.joins import salted_lookup, size_aware_lookup
from quotelake.sources.location import Location, materialize

SHINGLES_PER_BUCKET = 500_000

# Width of a shingle hash. A token stores the hash in its low bits and the frequency class in its high bits.
_HASH_BITS = 56
_MAX_FREQUENCY_CLASS = 127

_PACKED_BATCH_TEXT_BYTES = 4 * 2**20

# A shingle found in at least this many texts of a batch is a hot key candidate. The broadcast list is capped.
_HOT_CANDIDATE_FREQUENCY = 16
_MAX_HOT_SHINGLES = 100_000


class ShingleSets(NamedTuple):
    """Two materialized tables that describe the shingle sets of a corpus.

    ``members`` has every ``doc_id``, its ``n_shingles``, and its ``representative``: the smallest id with the same
    non-empty set. ``records`` has a representative's ``id``, ``size``, and the ascending ``tokens`` of the shingles
    it shares with other representatives. Unshared shingles are the rarest, and only their count is needed.
    """

    members: DataFrame
    records: DataFrame


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the count per text.

    A text that has words, but fewer than ``width``, produces a single shingle.
    """
    words = Words.split(texts)
    padded, offsets = words.padded_hashes(after=width - 1)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    window_hashes = hash_sequences(
        [padded[shift : len(padded) - width + 1 + shift] for shift in range(width)]
    )
    shingles = window_hashes[concat_ranges(offsets[:-1], counts)] >> (64 - _HASH_BITS)
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_idx = find_run_offsets(
        shingles, np.repeat(np.arange(len(counts)), counts)
    )[:-1]
    return shingles[distinct_idx], np.diff(np.searchsorted(distinct_idx, offsets))


def _batch_shingles(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    return tuple(
        map(
            np.concatenate,
            zip(
                *(
                    _hash_shingles(chunk["text"], width)
                    for chunk in split_text_batches([batch])
                )
            ),
        )
    )


def _compute_set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Compute each set's size and digest. The first row of a batch also lists the batch's hot shingle candidates."""

    def compute_digests(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, _PACKED_BATCH_TEXT_BYTES):
            shingles, sizes = _batch_shingles(batch, width)
            sets = (
                shingles[start:end]
                for start, end in pairwise(sizes_to_offsets(sizes).tolist())
            )
            distinct, counts = np.unique(shingles, return_counts=True)
            is_hot_candidate = counts >= _HOT_CANDIDATE_FREQUENCY
            hot_candidates = pa.StructArray.from_arrays(
                [distinct[is_hot_candidate].view(np.int64), counts[is_hot_candidate]],
                ["shingle", "frequency"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                        pa.binary(),
                    ),
                    "address": _hash_doc_ids(batch["doc_id"].to_numpy()).view(np.int64),
                    "suspects": pa.ListArray.from_arrays(
                        [0] + [len(hot_candidates)] * len(batch), hot_candidates
                    ),
                }
            )

    candidates_ddl = "suspects array<struct<shingle: long, frequency: long>>"
    return map_batches(
        texts,
        compute_digests,
        f"doc_id long, n_shingles long, digest binary, address long, {candidates_ddl}",
    )


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids) >> 1


def _find_hot_shingles(digests: DataFrame) -> np.ndarray:
    """Find shingles whose postings exceed a tenth of a bucket.

    They always rank last, so their postings don't need to be co-located for counting.
    """
    frequencies = (
        digests.selectExpr("inline(suspects)")
        .groupBy("shingle")
        .agg(*aliased_exprs(frequency="sum(frequency)"))
    )
    hot = frequencies.filter(f"frequency > {SHINGLES_PER_BUCKET // 10}").orderBy(
        "frequency", "shingle", ascending=False
    )
    return hot.limit(_MAX_HOT_SHINGLES).toArrow()["shingle"].to_numpy()


def _build_set_records(
    texts: DataFrame,
    sizes: DataFrame,
    hot_shingles: np.ndarray,
    width: int,
    bucket_count: int,
) -> DataFrame:
    """Shuffle postings by shingle to count them, then regroup the postings of shared shingles by document."""

    def get_partition_keys(shingles: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        keys = shingles.astype(np.uint64)
        is_hot = np.isin(shingles.view(np.int64), hot_shingles)
        keys[is_hot] = _hash_doc_ids(doc_ids[is_hot])
        return keys

    by_shingle = Route.to(bucket_count, get_partition_keys)
    by_document = Route.to(bucket_count, lambda _, doc_ids: _hash_doc_ids(doc_ids))

    def partition_postings(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, _PACKED_BATCH_TEXT_BYTES):
            shingles, counts = _batch_shingles(batch, width)
            yield by_shingle.pack(
                shingles, np.repeat(batch["doc_id"].to_numpy(), counts)
            )

    def rank_shingles(packed_pairs: pa.Table) -> pa.Table:
        shingles, doc_ids = unpack_pairs(packed_pairs)
        order = np.argsort(shingles)
        offsets = find_run_offsets(shingles[order])
        distinct = shingles[order[offsets[:-1]]]
        frequencies = np.diff(offsets)
        freq_classes = np.minimum(
            np.ceil(4 * np.log2(frequencies)), _MAX_FREQUENCY_CLASS
        ).astype(np.int64)
        freq_classes[np.isin(distinct, hot_shingles)] = _MAX_FREQUENCY_CLASS
        shared_idx = np.flatnonzero(freq_classes)
        tokens = np.repeat(
            freq_classes[shared_idx] << _HASH_BITS | distinct[shared_idx],
            frequencies[shared_idx],
        )
        token_doc_ids = doc_ids[
            order[concat_ranges(offsets[shared_idx], frequencies[shared_idx])]
        ]
        return pa.table(by_document.pack(tokens, token_doc_ids))

    def build_records(packed_pairs: pa.Table, set_sizes: pa.Table) -> pa.Table:
        tokens, doc_ids = unpack_pairs(packed_pairs)
        order = np.lexsort((tokens, doc_ids))
        offsets = find_run_offsets(doc_ids[order])
        ids = doc_ids[order[offsets[:-1]]]
        set_sizes = set_sizes.sort_by("doc_id")
        size = set_sizes["n_shingles"].take(
            np.searchsorted(set_sizes["doc_id"].to_numpy(), ids)
        )
        return pa.table(
            {
                "id": ids,
                "size": size,
                "tokens": pa.ListArray.from_arrays(offsets, tokens[order]),
            }
        )

    postings = by_shingle.deliver(
        map_batches(texts, partition_postings, PACKED_PAIRS_SCHEMA)
    )
    shared_postings = by_document.deliver(
        map_groups(postings, "bucket", rank_shingles, PACKED_PAIRS_SCHEMA)
    )
    sizes = sizes.selectExpr(
        f"address % {bucket_count} AS bucket", "doc_id", "n_shingles"
    )
    return map_cogroups(
        shared_postings,
        sizes,
        "bucket",
        build_records,
        "id long, size long, tokens array<long>",
    )


def build_shingle_sets(
    texts: DataFrame, width: int, min_shared_percent: int, scratch: Location
) -> ShingleSets:
    """Build the shingle sets of ``texts``, which must have unique ids.

    Only sets that share at least ``min_shared_percent`` of their shingles get a record.
    """
    digests = materialize(_compute_set_digests(texts, width), "sets", scratch)
    sets = digests.drop("suspects")
    representatives = sets.groupBy("digest").agg(
        *aliased_exprs(representative="min(doc_id)")
    )
    members = salted_lookup(
        sets, representatives, "digest", sets, "left", spread="doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "address",
        "coalesce(representative, doc_id) AS representative",
    )
    members = materialize(members, "members", scratch)
    is_duplicate = "doc_id != representative"
    duplicate_count, posting_count = members.selectExpr(
        f"count_if({is_duplicate})",
        f"coalesce(sum(IF({is_duplicate}, 0, n_shingles)), 0)",
    ).first()
    unique_texts = size_aware_lookup(
        texts,
        members.filter(is_duplicate).select("doc_id"),
        "doc_id",
        duplicate_count,
        "left_anti",
    )
    bucket_count = posting_count // SHINGLES_PER_BUCKET + 1
    records = _build_set_records(
        unique_texts,
        members.filter(f"NOT {is_duplicate}"),
        _find_hot_shingles(digests),
        width,
        bucket_count,
    )
    records = records.filter(
        f"100 * CAST(size(tokens) AS LONG) >= {min_shared_percent} * size"
    )
    return ShingleSets(
        members.drop("address"), materialize(records, "records", scratch)
    )
