"""Tests for the token store: lossless write/read round trips and single-document lookups."""

import struct
import zlib
from functools import cache
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from stakescope.llm import queries
from stakescope.llm.pieces import get_tokenizer_path
from stakescope.llm.token_store import CompressionConfig, TokenStore
from tests.llm.corpus import (
    assert_rows_equal,
    documents,
    make_edge_case_rows,
    read_table_rows,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def pack_token_ids(
    text: str | None, name: str = queries.BYTE_VOCABULARY, end_id: int = 2
) -> bytes:
    token_ids = [
        *library(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.fixture
def write(spark, tmp_path):
    def write_store(rows, name=queries.BYTE_VOCABULARY, end_id=2) -> TokenStore:
        store = TokenStore(spark, str(tmp_path / "store"))
        small_block_config = CompressionConfig(block_bytes=2_000)
        store.write(
            documents(spark, rows), get_tokenizer_path(name), end_id, small_block_config
        )
        return store

    return write_store


@pytest.mark.parametrize(
    "name, end_id", [(queries.BYTE_VOCABULARY, 2), (queries.WORD_VOCABULARY, 100_000)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(write, name, end_id):
    rng = Random(1)
    parts = [*" \n\t'sa1.<é 　—", "  ", " b", "<|endoftext|>"]
    rows = make_edge_case_rows() + [
        (-n, "".join(rng.choices(parts, k=n % 30))) for n in range(600)
    ]
    stored_rows = sorted(
        write(rows, name, end_id).read().collect(), key=lambda row: row.start
    )

    expected = [(doc_id, pack_token_ids(text, name, end_id)) for doc_id, text in rows]
    assert_rows_equal([(row.doc_id, bytes(row.ids)) for row in stored_rows], expected)
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *doc_ids]
    assert all(4 * row.n_tokens == len(row.ids) for row in stored_rows)
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


def test_zstd_frames_decompress_independently_and_dictionary_reduces_size(
    write, sample_dir
):
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    truncated_texts = {doc_id: text[:300] for doc_id, text in texts}
    store = write(truncated_texts.items())
    (dictionary,) = pq.read_table(f"{store.folder}/dictionary").to_pylist()
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary["content"])
    )

    size_with_dict = size_without_dict = 0
    for block in pq.read_table(f"{store.folder}/blocks").to_pylist():
        assert block["dictionary_sha256"] == dictionary["sha256"]
        for doc_id, (start, end) in zip(
            block["doc_ids"], pairwise(block["byte_offsets"])
        ):
            token_bytes = decompressor.decompress(block["frames"][start:end])
            assert np.frombuffer(token_bytes, "<u2").astype(
                "<u4"
            ).tobytes() == pack_token_ids(truncated_texts[doc_id])
            size_with_dict += end - start
            size_without_dict += len(
                zstandard.ZstdCompressor(write_checksum=True).compress(token_bytes)
            )
    assert 0 < size_with_dict < 0.9 * size_without_dict

    assert [bytes(row.ids) for row in store.lookup(417).collect()] == [
        pack_token_ids(truncated_texts[417])
    ]
    assert store.lookup(-1).collect() == []


def test_empty_input_creates_empty_store_that_is_not_overwritten(write):
    assert write([]).read().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write([(1, "text")])


def test_read_fails_on_dictionary_mismatch(spark, write):
    store = write([(1, "some text")])
    # Deliberately overwrite the dictionary with a fake one.
    fake_dictionary_df = spark.sql(
        "SELECT binary('other') AS content, '' AS sha256, 2 AS id_bytes"
    )
    fake_dictionary_df.write.mode("overwrite").parquet(f"{store.folder}/dictionary")
    with pytest.raises(PythonException, match="another dictionary"):
        store.read().collect()


def test_query_reports_offsets_and_checksums(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        packed_ids = pack_token_ids(text)
        expected.append((doc_id, start, len(packed_ids) // 4, zlib.crc32(packed_ids)))
        start += len(packed_ids) // 4
    assert_rows_equal(queries.stored_tokens(spark, sample_dir).collect(), expected)
