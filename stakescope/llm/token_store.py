"""On-disk token id storage, with one zstandard frame per document and a shared dictionary.

The dictionary lets short documents compress well while remaining independently readable.
A store is a directory of three Parquet tables, so Spark's commit protocol covers every file::

    blocks/      frames in ascending doc_id order, about 64 kB per row, with the row's offset
                 index (doc_ids, byte_offsets, token_offsets) and the dictionary's hash
    shards/      for each write task, the total token count of all preceding shards
    dictionary/  the dictionary, its hash and the bytes per token id; written last

Every input row is stored, including duplicates. Null doc_ids sort first, and ties are broken by
text hash. A null or empty text is stored as just the EOS token. A long text is never split; its
block grows to fit. Other columns are ignored, and an empty table produces an empty store.
"""

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    element_at,
    lit,
    octet_length,
    sha2,
    zeroifnull,
)
from tokenizers import Tokenizer

from stakescope.llm.arrays import (
    MEGABYTE,
    Batches,
    batch_by_weight,
    to_list_array,
    lengths_to_offsets,
    slices,
    get_text_buffers,
)
from stakescope.llm.frames import (
    bounded_sample,
    document_id,
    map_batches,
    text_hash,
    text_or_empty,
)
from stakescope.llm.pieces import (
    SLICE_BYTES,
    PieceEncoder,
    cut,
    piece_start_mask,
    word_start_byte_mask,
)
from stakescope.operators.ranking import assign_range_slices

BLOCKS_SCHEMA = (
    "shard int, first_doc_id long, last_doc_id long, dictionary_sha256 string,"
    " doc_ids array<long>, byte_offsets array<long>, token_offsets array<long>, frames binary"
)
SHARDS_SCHEMA = "shard int, tokens_before long"
DICTIONARY_SCHEMA = "content binary, sha256 string, id_bytes int"

# Tokenizing uncached words dominates write time, so each worker caches about 1.5 million words.
CACHED_BYTES = 72 * MEGABYTE

# Frames are already compressed. Small row groups and pages keep point lookups cheap.
BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * MEGABYTE),
    "parquet.page.size.row.check.min": "4",
}


@dataclass(frozen=True)
class CompressionConfig:
    """Compression settings for a token store.

    The dictionary is trained on at most ``sample_documents`` documents of at most
    ``sample_document_bytes`` each. It affects only the size of the store, not its content.
    """

    dictionary_bytes: int = 112_640
    sample_documents: int = 2_000
    sample_document_bytes: int = 8_192
    level: int = 3
    block_bytes: int = 65_536


class _Serializer:
    """Serializes texts as little-endian token ids, 16 or 32 bits wide to fit the vocabulary."""

    def __init__(self, tokenizer_path: str, eos_token_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = eos_token_id
        self._largest_id = max(
            eos_token_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self.id_bytes = 2 if self._largest_id < 1 << 16 else 4
        self._openers = self._safe_openers(json.loads(self._definition))

    @staticmethod
    def _safe_openers(config: dict) -> np.ndarray:
        """Return a mask of the word-start bytes at which text can safely be split.

        Only plain byte-level pre-tokenization is known to split before a word, so the mask is
        all false for any other tokenizer config.
        """
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and not any(
                token["rstrip"] or " " in token["content"] for token in added_tokens
            )
        )
        return (
            word_start_byte_mask(token["content"] for token in added_tokens)
            & is_plain_byte_level
        )

    @cached_property
    def _encoder(self) -> PieceEncoder:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A byte-level token has one character per input byte.
        token_byte_lengths = np.zeros(self._largest_id + 1, np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            token_byte_lengths[token_id] = len(token)
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            token_byte_lengths[token_id] = len(token.content.encode())

        def encode_pieces(pieces: pa.Array) -> pa.Array:
            """Encode each run of pieces as one text for speed, then split the ids by piece."""
            offsets, data = get_text_buffers(pieces)
            is_run_boundary = ~piece_start_mask(data, self._openers)[offsets]
            is_run_boundary[:-1] |= np.diff(offsets) < 2
            is_run_boundary[0] = True
            runs = cut(data, offsets[is_run_boundary]).to_pylist()
            encodings = tokenizer.encode_batch_fast(runs, add_special_tokens=False)
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
            if is_run_boundary.all():
                return ids
            token_byte_offsets = lengths_to_offsets(
                token_byte_lengths[ids.values.to_numpy()]
            )
            return to_list_array(
                np.searchsorted(token_byte_offsets, offsets), ids.values
            )

        return PieceEncoder(encode_pieces, self._openers, CACHED_BYTES)

    def __getstate__(self) -> dict:
        """Exclude the cached encoder from pickling so that each worker builds its own."""
        return {name: value for name, value in vars(self).items() if name != "_encoder"}

    def serialize(self, texts: pa.Array) -> list[bytes]:
        ids = self._encoder.encode(texts)
        offsets = ids.offsets.to_numpy()
        flat_ids = ids.values.to_numpy().astype(f"<u{self.id_bytes}")
        ids_with_eos = np.insert(flat_ids, offsets[1:], self._end_id)
        return [
            ids_with_eos[start:end].tobytes()
            for start, end in pairwise(offsets + np.arange(len(offsets)))
        ]


def _train_dictionary(
    texts: DataFrame, serializer: _Serializer, compression: CompressionConfig
) -> bytes:
    """Train the shared dictionary, falling back to the raw sample if it is too small to train on."""
    sample = bounded_sample(texts.select("text"), compression.sample_documents)
    short_texts = sample.filter(
        octet_length("text") <= compression.sample_document_bytes
    )
    payloads = sorted(
        set(serializer.serialize(short_texts.toArrow()["text"].combine_chunks()))
    )
    try:
        return zstandard.train_dictionary(
            compression.dictionary_bytes, payloads, k=256, d=8, level=compression.level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(payloads)[: compression.dictionary_bytes]


def _compress_blocks(
    sorted_texts: DataFrame,
    serializer: _Serializer,
    dictionary: bytes,
    compression: CompressionConfig,
) -> DataFrame:
    """Tokenize and compress each partition's sorted texts into ``BLOCKS_SCHEMA`` rows."""
    serializer_bc = sorted_texts.sparkSession.sparkContext.broadcast(serializer)
    sha256 = hashlib.sha256(dictionary).hexdigest()

    def compress_documents(batches: Batches) -> Iterator[tuple]:
        # Disable tokenizer threading because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        compressor = zstandard.ZstdCompressor(
            compression.level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        for batch in slices(batches, SLICE_BYTES):
            shard = batch["slice"][0].as_py()
            payloads = serializer_bc.value.serialize(batch["text"])
            for doc_id, payload in zip(batch["doc_id"].to_pylist(), payloads):
                yield shard, doc_id, len(
                    payload
                ) // serializer_bc.value.id_bytes, compressor.compress(payload)

    def build_blocks(batches: Batches) -> Batches:
        tokens_written = 0
        long_list_type = pa.list_(pa.int64())
        for block in batch_by_weight(
            compress_documents(batches),
            lambda row: len(row[-1]),
            compression.block_bytes,
        ):
            shards, doc_ids, token_counts, frames = zip(*block)
            yield pa.record_batch(
                {
                    "shard": pa.array(shards[:1], pa.int32()),
                    "first_doc_id": pa.array(doc_ids[:1], pa.int64()),
                    "last_doc_id": pa.array(doc_ids[-1:], pa.int64()),
                    "dictionary_sha256": [sha256],
                    "doc_ids": pa.array([doc_ids], long_list_type),
                    "byte_offsets": pa.array(
                        [lengths_to_offsets(list(map(len, frames)))], long_list_type
                    ),
                    "token_offsets": pa.array(
                        [tokens_written + lengths_to_offsets(token_counts)],
                        long_list_type,
                    ),
                    "frames": [b"".join(frames)],
                }
            )
            tokens_written += sum(token_counts)

    return map_batches(sorted_texts, build_blocks, BLOCKS_SCHEMA)


@dataclass(frozen=True)
class TokenStore:
    """A token store located at ``folder`` on any file system that Spark can access."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_token_id: int,
        compression: CompressionConfig = CompressionConfig(),
    ) -> None:
        """Write each ``text`` as token ids followed by ``eos_token_id``. Fails if the store exists."""
        serializer = _Serializer(tokenizer_path, eos_token_id)
        texts = docs.select(document_id(), text_hash(), text_or_empty())
        dictionary = _train_dictionary(texts, serializer, compression)
        sorted_texts = assign_range_slices(
            texts, "doc_id", "text_hash"
        ).sortWithinPartitions("doc_id", "text_hash")
        blocks = _compress_blocks(sorted_texts, serializer, dictionary, compression)
        blocks.write.options(**BLOCK_WRITE_OPTIONS).parquet(f"{self.folder}/blocks")

        preceding_window = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        (
            self._table("blocks", BLOCKS_SCHEMA)
            .groupBy("shard")
            .agg(F.max(element_at("token_offsets", -1)).alias("tokens"))
            .select(
                "shard",
                zeroifnull(F.sum("tokens").over(preceding_window)).alias(
                    "tokens_before"
                ),
            )
            .write.parquet(f"{self.folder}/shards")
        )
        (
            self.spark.range(1, numPartitions=1)
            .select(lit(dictionary).alias("content"))
            .withColumns(
                {"sha256": sha2("content", 256), "id_bytes": lit(serializer.id_bytes)}
            )
            .write.parquet(f"{self.folder}/dictionary")
        )

    def read(self) -> DataFrame:
        """Return every document as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned
        32-bit integers. The read fails on a corrupt frame or a dictionary mismatch.
        """
        return self._decompress(self._frames(self._table("blocks", BLOCKS_SCHEMA)))

    def lookup(self, doc_id: int) -> DataFrame:
        """Return the ``read`` rows for one ``doc_id``, skipping unrelated blocks and frames."""
        first_id = col("first_doc_id")
        last_id = col("last_doc_id")
        in_range = (first_id.isNull() | (first_id <= doc_id)) & (last_id >= doc_id)
        frames = self._frames(self._table("blocks", BLOCKS_SCHEMA).filter(in_range))
        return self._decompress(frames.filter(col("doc_id") == doc_id))

    def _table(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table_name}")

    def _frames(self, blocks: DataFrame) -> DataFrame:
        """Explode blocks into one row per frame using their offset index.

        The shards table has one row per partition, so it is small enough to broadcast.
        """
        explode_expr = """inline(transform(doc_ids, (id, i) -> struct(
            id AS doc_id,
            token_offsets[i] AS start,
            token_offsets[i + 1] - token_offsets[i] AS n_tokens,
            substring(frames, int(byte_offsets[i]) + 1, int(byte_offsets[i + 1] - byte_offsets[i]))
                AS frame)))"""
        return (
            blocks.selectExpr("shard", "dictionary_sha256", explode_expr)
            .join(broadcast(self._table("shards", SHARDS_SCHEMA)), "shard")
            .withColumn("start", col("tokens_before") + col("start"))
        )

    def _decompress(self, frames: DataFrame) -> DataFrame:
        dictionary, _, id_bytes = self._table("dictionary", DICTIONARY_SCHEMA).first()
        sha256 = hashlib.sha256(dictionary).hexdigest()

        def decompress(batches: Batches) -> Batches:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for batch in slices(batches, column="frame"):
                if batch["dictionary_sha256"].unique().to_pylist() != [sha256]:
                    raise ValueError(
                        "The blocks were compressed with another dictionary"
                    )
                payloads = map(decompressor.decompress, batch["frame"].to_pylist())
                ids = [
                    np.frombuffer(payload, f"<u{id_bytes}").astype("<u4").tobytes()
                    for payload in payloads
                ]
                metadata = batch.select(["doc_id", "start", "n_tokens"])
                yield metadata.append_column("ids", pa.array(ids))

        return map_batches(
            frames, decompress, "doc_id long, start long, n_tokens long, ids binary"
        )
