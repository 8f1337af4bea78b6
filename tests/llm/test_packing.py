"""Test Karmarkar-Karp differencing against a reference implementation, and lossless tokenization and packing."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm.differencing import partition_by_differencing
from quotelake.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    assign_windows,
    pack_documents,
)
from quotelake.llm.tokenizing import WordwiseTokenizer
from tests.llm.corpus import (
    get_texts_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
)

FRAGMENTS = [*"  \n\t\r\xa0\x85\u2003\x1caéà漢😀1.\0", "'s"]


@pytest.fixture(scope="module")
def tokenizers() -> tuple[Tokenizer, WordwiseTokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), WordwiseTokenizer(tokenizer_json)


def reference_partition_sums(sizes: list[int], window_count: int) -> list[int]:
    partitions = [[0] * (window_count - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[-1] - sums[0])
        partitions.append(
            sorted(a + b for a, b in zip(partitions.pop(), reversed(partitions.pop())))
        )
    return partitions[0]


@pytest.mark.parametrize("window_count", [1, 2, 3, 7, 20, 50])
def test_differencing_matches_reference_partition_sums(window_count):
    sizes = np.random.default_rng(window_count).integers(1, 10**12, 40).tolist()
    sums = np.bincount(
        partition_by_differencing(sizes, window_count), sizes, window_count
    )
    assert sorted(sums) == reference_partition_sums(sizes, window_count)


def test_adds_windows_until_none_exceeds_capacity():
    assert sorted(assign_windows(np.array([6, 6, 6]), capacity=10)) == [0, 1, 2]
    assert len(assign_windows(np.array([], int), capacity=10)) == 0


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_wordwise_encoding_matches_reference_tokenizer(tokenizers, texts):
    reference, wordwise = tokenizers
    [(ids, offsets)] = wordwise.encode([pa.array(texts)])
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_plain_words_skip_pre_tokenizer_regardless_of_trailing_punctuation(
    tokenizers, monkeypatch
):
    reference = tokenizers[0]
    wordwise = WordwiseTokenizer(tokenizers[0].to_str())
    captured = []
    encode_words = wordwise._encode_words
    monkeypatch.setattr(
        wordwise,
        "_encode_words",
        lambda words: captured.extend(words.to_pylist()) or encode_words(words),
    )
    text = "Straße river, river. river привет ÿes it's 2×2"
    [(ids, _)] = wordwise.encode([pa.array([text])])
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
    assert [word.decode() for word in captured] == [",", ".", " it's", " 2×2"]


@pytest.mark.parametrize("added", [[], ["ive"], ["<a.b>", "r,"]])
def test_unicode_characters_and_added_tokens_match_reference_tokenizer(
    tokenizers, monkeypatch, added
):
    monkeypatch.setattr("quotelake.llm.tokenizing.MOST_KNOWN_WORDS", 500)
    reference = Tokenizer.from_str(tokenizers[0].to_str())
    reference.add_tokens(added)
    wordwise = WordwiseTokenizer(reference.to_str())
    words = [
        "river,",
        "<a.b>",
        "long" * 2000,
        *(f"th{chr(code)}e. {chr(code)}," for code in range(0x500)),
    ]
    for text in (" ".join(words), " ".join(reversed(words))):
        [(ids, _)] = wordwise.encode([pa.array([text])])
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="byte-level"):
        WordwiseTokenizer(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
                encoding="utf-8"
            )
        )


@pytest.mark.parametrize("trims, most_padding", [(5, 0.01), (0, 0.05)])
def test_packing_round_trips_every_document(spark, tokenizers, trims, most_padding):
    rows = [
        *(
            (doc_id, " ".join(generate_words(doc_id, 1 + doc_id * 37 % 400)))
            for doc_id in range(400)
        ),
        *make_edge_case_rows(),
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows, partitions=2), trims=trims, pool_bytes=300_000
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7).collect()
    }
    restored = {}
    token_counts = dict.fromkeys(sequences, 0)
    chunks = packed_df.collect()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id] and chunk.length > 0
        token_counts[chunk.sequence_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = restored.setdefault((chunk.doc_id, chunk.doc_tokens), [])
        assert chunk.start == len(ids)
        ids += np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ].tolist()

    encoded = {
        key: tokenizers[0].encode(text, add_special_tokens=False).ids
        for key, text in get_texts_by_id(rows).items()
    }
    assert restored == {
        (doc_id, len(ids) + 1): [*ids, 0] for doc_id, ids in encoded.items()
    }
    for sequence_id, length in token_counts.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[length:].tolist()
        assert length <= 1024 and padding == (
            [] if length.bit_count() == 1 else [7] * (1024 - length)
        )
    assert 1 - sum(token_counts.values()) / (1024 * len(token_counts)) < most_padding


def test_handles_empty_texts_and_empty_input(spark):
    [sequence] = assemble_sequences(
        pack_documents(make_documents_df(spark, [(1, None), (2, "")], partitions=1))
    ).collect()
    assert (sequence.doc_ids, sequence.offsets, bytes(sequence.ids)) == (
        [1, 2],
        [0, 1],
        bytes(8),
    )
    assert pack_documents(make_documents_df(spark, [])).isEmpty()


def test_sequences_are_independent_of_input_row_order(spark):
    def permute_rows(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    docs_df = make_documents_df(
        spark, [(doc_id, "some words " * (doc_id % 3 + 1)) for doc_id in range(60)]
    )
    docs_df = docs_df.select("doc_id", "text").mapInArrow(
        permute_rows, "doc_id long, text string"
    )
    sequences_df = assemble_sequences(pack_documents(docs_df, capacity=32), capacity=32)
    assert (
        sequences_df.orderBy("sequence_id").collect()
        == sequences_df.orderBy("sequence_id").collect()
    )
