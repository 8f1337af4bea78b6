"""Pack tokenized documents into training sequences of near-equal length."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quotelake.functions.columns import aliased_exprs
from quotelake.llm.batches import (
    Batches,
    binary_array,
    sizes_to_offsets,
    map_batches,
    concat_ranges,
    find_run_offsets,
    split_text_batches,
)
from quotelake.llm.differencing import partition_by_differencing
from quotelake.llm.documents import deduplicate_texts
from quotelake.llm.tokenizing import task_tokenizer
from quotelake.sources.location import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Per-row overhead added to the text size, so that pools of very short texts stay bounded too.
_BYTES_PER_ROW = 256


def assign_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each size to a window, increasing the window count from its lower bound until none overflows."""
    window_count = -(-int(sizes.sum()) // capacity)
    attempts = 0
    while True:
        windows = partition_by_differencing(sizes.tolist(), window_count)
        overflow = int(np.maximum(np.bincount(windows, sizes) - capacity, 0).sum())
        if not overflow:
            return windows
        attempts += 1
        window_count += max(overflow // capacity, attempts // 2, 1)


def split_into_chunks(doc_bounds: np.ndarray, capacity: int, trims: int) -> np.ndarray:
    """Split the documents delimited by ``doc_bounds`` into chunks and return the chunk boundaries.

    Each document is split every ``capacity`` tokens. Then, for up to ``trims`` rounds, the partial chunks are
    balanced across the minimum number of windows, and each window's overflow is split off its longest chunk. The
    resulting small chunks even out the window sizes during packing.
    """
    chunk_counts = -(-np.diff(doc_bounds) // capacity)
    chunk_bounds = np.union1d(
        doc_bounds,
        np.repeat(doc_bounds[:-1], chunk_counts)
        + capacity * concat_ranges(0 * chunk_counts, chunk_counts),
    )
    for _ in range(trims):
        partial_chunks = np.flatnonzero(np.diff(chunk_bounds) < capacity)
        sizes = chunk_bounds[partial_chunks + 1] - chunk_bounds[partial_chunks]
        windows = partition_by_differencing(
            sizes.tolist(), -(-int(sizes.sum()) // capacity)
        )
        overflow = np.bincount(windows, sizes).astype(np.int64) - capacity
        order = np.lexsort((sizes, windows))
        longest = order[find_run_offsets(windows[order])[1:] - 1]
        should_split = (overflow > 0) & (overflow < sizes[longest])
        if not should_split.any():
            break
        chunk_bounds = np.union1d(
            chunk_bounds,
            (chunk_bounds[partial_chunks[longest] + 1] - overflow)[should_split],
        )
    return chunk_bounds


def pack_chunks(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based window index and offset in that window. Full-size chunks get their own window."""
    is_full = sizes == capacity
    windows = np.cumsum(is_full) - 1
    windows[~is_full] = is_full.sum() + assign_windows(sizes[~is_full], capacity)
    order = np.argsort(windows, kind="stable")
    global_offsets = sizes_to_offsets(sizes[order])
    offsets = np.empty_like(windows)
    offsets[order] = (
        global_offsets[:-1]
        - global_offsets[find_run_offsets(windows[order])[windows[order]]]
    )
    return windows, offsets


def _pool_batches(batches: Batches, pool_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    pool, size = [], 0
    for batch in split_text_batches(batches):
        pool.append(batch)
        size += batch["text"].nbytes + _BYTES_PER_ROW * len(batch)
        if size >= pool_bytes:
            yield pool
            pool, size = [], 0
    if pool:
        yield pool


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    eos_id: int = 0,
    trims: int = 5,
    pool_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Each task balances pools of about ``pool_bytes`` of text by Karmarkar-Karp differencing, so token ids are never
    shuffled and memory doesn't grow with the input. With ``trims=0`` only documents longer than a window are split,
    at the cost of a few percent of padding. ``tokenizer_path`` is a ``tokenizers`` file on the driver and defaults
    to the byte-level BPE in the ``TOKENIZER_DIR`` directory.

    Returns one row per chunk: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id`` (unique, not consecutive), ``offset`` within the sequence (chunks are contiguous), and ``ids`` as
    little-endian uint32 values. A null or empty text yields only ``eos_id``. Rows with a null ``doc_id`` are dropped,
    duplicate ``doc_id`` values keep the maximum text, and empty input returns no rows.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def pack_pools(batches: Batches) -> Batches:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in _pool_batches(batches, pool_bytes):
            encoded = [
                (
                    np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False),
                    np.diff(bounds) + 1,
                )
                for ids, bounds in task_tokenizer(tokenizer_json.value).encode(
                    [batch["text"] for batch in pool]
                )
            ]
            doc_tokens = np.concatenate([counts for _, counts in encoded])
            doc_bounds = sizes_to_offsets(doc_tokens)
            chunk_bounds = split_into_chunks(doc_bounds, capacity, trims)
            windows, offsets = pack_chunks(np.diff(chunk_bounds), capacity)
            doc_indices = np.searchsorted(doc_bounds, chunk_bounds[:-1], "right") - 1
            chunks = {
                "doc_id": pa.concat_arrays([batch["doc_id"] for batch in pool]).take(
                    doc_indices
                ),
                "start": chunk_bounds[:-1] - doc_bounds[doc_indices],
                "length": np.diff(chunk_bounds),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": next_sequence_id + windows,
                "offset": offsets,
                "ids": binary_array(
                    np.concatenate([ids for ids, _ in encoded]), chunk_bounds
                ),
            }
            yield from split_text_batches([pa.record_batch(chunks)], column="ids")
            next_sequence_id += int(windows.max()) + 1
            del encoded, chunks

    return map_batches(deduplicate_texts(docs), pack_pools, _CHUNKS_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0, is_stored: bool = False
) -> DataFrame:
    """Concatenate the chunks from :func:`pack_documents` into one row per ``sequence_id``.

    ``ids`` is padded to ``capacity`` unless its ``length`` is a power of two. ``doc_ids`` and ``offsets``
    record where each chunk starts, for building attention masks.

    Chunk placement depends on row order within a task, which may change when the task is retried after executor
    loss. To avoid mixing two attempts in one sequence, ``chunks`` is materialized first unless ``is_stored`` is set.
    """
    chunks = chunks if is_stored else materialize(chunks, "pieces")
    sorted_chunks = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    pad_length = f"IF(bit_count(length) = 1, 0, {capacity} - length)"
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return (
        chunks.groupBy("sequence_id")
        .agg(*aliased_exprs(length="sum(length)", parts=sorted_chunks))
        .selectExpr(
            "sequence_id",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            f"concat(aggregate(parts.ids, X'', (a, b) -> concat(a, b)), unhex(repeat('{pad_hex}', {pad_length}))) AS ids",
        )
    )
