"""Vectorized word splitting, and 64-bit hashing of words and word sequences."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotelake.llm.batches import sizes_to_offsets, concat_ranges

_SPACE = 0x20

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of ``data``, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def hash_ranges(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each non-empty byte range. ``windows`` is the output of :func:`sliding_uint64`."""

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            (windows[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        extra_chunks = (lengths[long_idx] - 1) // 8
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunk_hashes = hash_chunks(
            np.repeat(starts[long_idx], extra_chunks) + chunk_offsets,
            np.repeat(lengths[long_idx], extra_chunks) - chunk_offsets,
        )
        hashes[long_idx] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
        )
    return hashes


def hash_sequences(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine columns of word hashes into one hash per row."""
    combined = columns[0].view(np.uint64)
    for column in columns[1:]:
        combined = combined * GOLDEN_GAMMA + column.view(np.uint64)
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text ``i`` covers the word indices ``bounds[i]:bounds[i + 1]``."""

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> "Words":
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        folded = b" ".join([b"", *encoded, b""]).translate(translation_table)
        in_word = np.frombuffer(folded, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        return cls(
            folded,
            starts,
            ends,
            np.searchsorted(
                starts, sizes_to_offsets([len(text) + 1 for text in encoded])
            ),
        )

    def __getitem__(self, number: int) -> bytes:
        return self.folded[self.starts[number] : self.ends[number]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_ranges(
            sliding_uint64(self.folded), self.starts, self.ends - self.starts
        )

    def padded_hashes(
        self, before: int = 0, after: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes with ``before`` and ``after`` zeros around each text, and the padded text offsets."""
        offsets = sizes_to_offsets(self.counts + before + after)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1] + before, self.counts)] = self.hashes()
        return padded, offsets
