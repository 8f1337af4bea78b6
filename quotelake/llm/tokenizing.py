"""Batch byte-level BPE tokenization that encodes each distinct word only once."""

import functools
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from quotelake.llm.batches import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    raw_bytes,
    find_run_offsets,
)

# The tokenizer holds on the order of a hundred bytes per returned id, so keep the input to each call small.
_BYTES_PER_CALL = 4096

# Maximum number of words whose ids are cached between calls. The first words seen include nearly all frequent ones.
MOST_KNOWN_WORDS = 400_000

# Latin or Cyrillic letters with an optional leading space. The pre-tokenizer never splits such a word.
_PLAIN_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u047f]*$"

# This byte never occurs in UTF-8, so it can delimit words within a string. The model is fastest on short strings.
_SEPARATOR_BYTE = 0xFF
_BYTES_PER_STRING = 512

# A byte-level vocabulary maps visible bytes to themselves, and the rest to characters starting at U+0100.
_BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_BYTE_CHARACTERS[np.r_[:0x21, 0x7F:0xA1, 0xAD]] = np.arange(0x100, 0x144)


def _find_word_boundaries(data: np.ndarray, punctuation: bytes) -> np.ndarray:
    """Return a mask of guaranteed word boundaries over the byte offsets of UTF-8 text, including the end offset.

    A boundary is where whitespace follows a visible character, or a ``punctuation`` byte follows a-z.
    No byte-level BPE token spans a boundary, so the words between can be encoded independently. Only visible
    characters that are cheap to detect count: printable ASCII, and U+00C0 to U+07FF.
    """
    space_idx = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    last_byte = data[space_idx - 1]
    lead_byte = data[space_idx - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx] = ((last_byte > 0x20) & (last_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    for mark in punctuation:
        prev_idx = np.flatnonzero(data[1:] == mark)
        is_boundary[prev_idx + 1] = (data[prev_idx] >= ord("a")) & (
            data[prev_idx] <= ord("z")
        )
    return is_boundary


def _split_into_words(
    texts: pa.Array, punctuation: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, including leading whitespace, and each text's offset into them."""
    data, text_offsets = raw_bytes(texts)
    is_boundary = _find_word_boundaries(data, punctuation)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, text_offsets)


def _without_pre_tokenizer(
    tokenizer: Tokenizer, tokens: Sequence[str], added_tokens: Sequence[str]
) -> Tokenizer | None:
    """Return the tokenizer without its pre-tokenizer, or None if that could change the ids of delimited plain words."""
    model = tokenizer.model
    if not isinstance(model, models.BPE) or model.ignore_merges or model.fuse_unk:
        return None
    has_affixes = model.continuing_subword_prefix or model.end_of_word_suffix
    separator_never_merges = [
        token for token in tokens if chr(_SEPARATOR_BYTE) in token
    ] == [chr(_SEPARATOR_BYTE)]
    has_added_words = any(re.match(_PLAIN_WORD, token) for token in added_tokens)
    return (
        Tokenizer(model)
        if separator_never_merges and not has_affixes and not has_added_words
        else None
    )


class WordwiseTokenizer:
    """A word-caching tokenizer that produces the same ids as its ``tokenizers`` definition, adding no special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_regex_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_regex_byte_level
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer is not None
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE that neither normalizes nor prefixes its text"
            )
        # A byte-level vocabulary uses one character per byte, so a token's length is its size in bytes.
        tokens = list(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        )
        self._token_bytes = np.array([len(token) for token in tokens])
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks = bytes(
            mark for mark in b".," if mark not in "".join(added_tokens).encode()
        )
        self._model = _without_pre_tokenizer(self._tokenizer, tokens, added_tokens)
        self._known = (
            pa.array([], pa.binary()),
            np.empty(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with the full tokenizer, concatenating them for speed where a word boundary is preserved."""
        data, offsets = raw_bytes(words)
        required_splits = offsets[~_find_word_boundaries(data, self._marks)[offsets]]
        splits = np.union1d(
            required_splits, offsets[find_run_offsets(offsets // _BYTES_PER_CALL)[:-1]]
        )
        strings = binary_array(data, splits).cast(pa.string()).to_pylist()
        encodings = (
            self._tokenizer.encode_batch_fast([string], add_special_tokens=False)
            for string in strings
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for [encoding] in encodings), np.uint32
        )
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that need no pre-tokenization directly with the BPE model, which takes half the time."""
        data, offsets = raw_bytes(words)
        text = (
            _BYTE_CHARACTERS[np.insert(data, offsets[1:], _SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        offsets = offsets + np.arange(len(offsets))
        splits = np.union1d(
            offsets[-1:], offsets[find_run_offsets(offsets // _BYTES_PER_STRING)[:-1]]
        )
        strings = (text[start:end] for start, end in pairwise(splits.tolist()))
        encodings = (
            self._model.encode_batch_fast([string], add_special_tokens=False)
            for string in strings
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for [encoding] in encodings), np.uint32
        )
        separator_idx = np.flatnonzero(
            ids == self._tokenizer.token_to_id(chr(_SEPARATOR_BYTE))
        )
        return np.delete(ids, separator_idx), np.concatenate(
            [[0], separator_idx - np.arange(len(separator_idx))]
        )

    def _look_up(
        self, distinct_words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat id array with each word's start offset and id count. Only cache misses are encoded."""
        cached_words, cached_ids, cached_offsets = self._known
        hit_idx = pc.index_in(cached_words, distinct_words).fill_null(-1).to_numpy()
        slots = np.full(len(distinct_words), -1)
        slots[hit_idx[hit_idx >= 0]] = np.flatnonzero(hit_idx >= 0)
        miss_idx = np.flatnonzero(slots < 0)
        matches = pc.match_substring_regex(
            distinct_words.take(miss_idx).cast(pa.string()), _PLAIN_WORD
        )
        is_plain = matches.to_numpy(zero_copy_only=False) & (self._model is not None)
        plain_ids, plain_offsets = self._encode_plain_words(
            distinct_words.take(miss_idx[is_plain])
        )
        other_ids, other_offsets = self._encode_words(
            distinct_words.take(miss_idx[~is_plain])
        )
        miss_idx = np.concatenate([miss_idx[is_plain], miss_idx[~is_plain]])
        slots[miss_idx] = len(cached_words) + np.arange(len(miss_idx))
        ids = np.concatenate([cached_ids, plain_ids, other_ids])
        new_offsets = np.concatenate(
            [plain_offsets[:-1], other_offsets + len(plain_ids)]
        )
        offsets = np.concatenate([cached_offsets[:-1], new_offsets + len(cached_ids)])
        if free_slots := MOST_KNOWN_WORDS - len(cached_words):
            words_to_cache = pa.concat_arrays(
                [cached_words, distinct_words.take(miss_idx[:free_slots])]
            )
            self._known = (
                words_to_cache,
                ids[: offsets[len(words_to_cache)]],
                offsets[: len(words_to_cache) + 1],
            )
        return ids, offsets[slots], offsets[slots + 1] - offsets[slots]

    def encode(
        self, chunks: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each array of non-null texts, yield a flat array of token ids and the text offsets into it."""
        words, text_offsets = zip(
            *(_split_into_words(chunk, self._marks) for chunk in chunks)
        )
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        token_ids, word_starts, id_counts = self._look_up(dict_encoded.dictionary)
        codes = np.split(
            dict_encoded.indices.to_numpy(),
            sizes_to_offsets(list(map(len, words)))[1:-1],
        )
        del words
        for chunk_codes, chunk_offsets in zip(codes, text_offsets):
            counts = id_counts[chunk_codes]
            yield token_ids[
                concat_ranges(word_starts[chunk_codes], counts)
            ], sizes_to_offsets(counts)[chunk_offsets]


@functools.lru_cache(maxsize=1)
def task_tokenizer(definition: str) -> WordwiseTokenizer:
    """Return the tokenizer shared by this worker's tasks. Parallelism is disabled because each task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordwiseTokenizer(definition)
