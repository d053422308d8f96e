"""Test BPE against the tokenizers library, and its merges against a naive implementation."""

import hashlib
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stakescope.llm import bpe, pieces, queries
from stakescope.llm.arrays import lengths_to_offsets
from stakescope.llm.merges import MergeTable
from tests.llm.corpus import (
    assert_rows_equal,
    documents,
    make_edge_case_rows,
    read_table_rows,
)
from tests.rows import frame

MERGES = [
    (0, 0, 3),
    (1, 2, 4),
    (3, 0, 5),
    (0, 1, 6),
    (3, 3, 7),
    (4, 4, 8),
    (6, 3, 9),
    (2, 5, 10),
]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'s",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "Σ",
    "́",
    "the",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join)


def vocabulary() -> str:
    return pieces.get_tokenizer_path(queries.WORD_VOCABULARY)


@cache
def both() -> tuple[bpe.WordBpe, Tokenizer]:
    return bpe.WordBpe(vocabulary()), Tokenizer.from_file(vocabulary())


def expected_for(text: str | None) -> tuple[list[int], str]:
    reference_tokenizer = both()[1]
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


def merged_one_by_one(word: list[int]) -> list[int]:
    ranks = {(a, b): rank for rank, (a, b, _) in enumerate(MERGES)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], MERGES[rank][2], *word[pos + 2 :]]
    return word


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 2), max_size=12), st.integers(1, 12)))
)
def test_merge_matches_naive_implementation_for_short_and_long_words(word_specs):
    words = [pattern * repeats for pattern, repeats in word_specs]
    symbols = np.array(sum(words, []), np.int32)
    ids, offsets = MergeTable(np.array(MERGES)).merge(
        symbols, lengths_to_offsets(list(map(len, words)))
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(merged_one_by_one, words))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(texts):
    tokenizer = both()[0]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    actual = zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())
    assert list(actual) == list(map(expected_for, texts))


def test_cache_collisions_and_resets_do_not_affect_encoding(monkeypatch, sample_dir):
    monkeypatch.setattr(pieces, "CACHE_SLOT_BITS", 4)
    monkeypatch.setattr(pieces, "CACHED_ID_BYTES", 20_000)
    tokenizer = bpe.WordBpe(vocabulary())
    for (text,) in read_table_rows(sample_dir, "documents", "text")[:30]:
        assert tokenizer.encode(pa.array([text])).to_pylist() == [expected_for(text)[0]]


def test_encode_and_decode_return_one_row_per_edge_case_row(spark):
    rows = make_edge_case_rows()
    encoded_df = bpe.encode(documents(spark, rows), vocabulary())
    assert_rows_equal(
        encoded_df.collect(), [(doc_id, expected_for(text)[0]) for doc_id, text in rows]
    )
    decoded_df = bpe.decode(encoded_df, vocabulary())
    assert_rows_equal(
        decoded_df.collect(), [(doc_id, expected_for(text)[1]) for doc_id, text in rows]
    )
    assert bpe.round_trip(documents(spark, []), vocabulary()).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, [None, 320, -4, 10**6, 49_407]), (2, None), (3, [])]
    decoded_df = bpe.decode(
        frame(spark, rows, "doc_id long, token_ids array<int>"), vocabulary()
    )
    assert_rows_equal(
        decoded_df.collect(), [(1, "a</w> <|endoftext|>"), (2, ""), (3, "")]
    )


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word-end"):
        bpe.WordBpe(pieces.get_tokenizer_path(queries.BYTE_VOCABULARY))


def test_round_trip_query_checksums_match_reference_tokenizer(spark, sample_dir):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids, decoded = expected_for(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir).collect(), expected)
