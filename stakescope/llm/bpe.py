"""BPE encoding and decoding of a corpus, in one pass with no shuffle.

The vocabulary is a ``tokenizers`` JSON file for a byte-level BPE that uses an end-of-word suffix
and drops whitespace. That library is used only for normalization and pre-tokenization, so that its
Unicode tables apply; merges are applied in ``stakescope.llm.merges``.

Each input row produces one output row, so duplicate rows and null ids are preserved and empty input
gives empty output. Null text is treated as empty, texts are never truncated, and extra columns are
ignored.
"""

import hashlib
import json
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stakescope.llm.arrays import Batches, to_list_array, lengths_to_offsets, slices
from stakescope.llm.frames import document_id, map_batches, text_or_empty
from stakescope.llm.merges import MergeTable
from stakescope.llm.pieces import SLICE_BYTES, PieceEncoder, word_start_byte_mask


class WordBpe:
    """A BPE vocabulary and its merges. Its size depends on the tokenizer file, not the corpus."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or config["decoder"]:
            raise ValueError(
                f"{path} is not a BPE with word-end marks and without a decoder"
            )
        vocabulary = model["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        merges = [
            [vocabulary[a], vocabulary[b], vocabulary[a + b]]
            for a, b in model["merges"]
        ]
        self._merges = np.array(merges, np.int32)
        # Token id of each character: row 0 within a word, row 1 at the end of a word.
        alphabet = [token for token in vocabulary if len(token) == 1]
        self._symbols = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for char in alphabet:
            self._symbols[:, ord(char)] = vocabulary[char], vocabulary[char + suffix]
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitting = json.dumps(config | empty_model_config)

    @cached_property
    def _encoder(self) -> PieceEncoder:
        """The encoder, built lazily on each worker and cached for its later tasks."""
        tokenizer = Tokenizer.from_str(self._splitting)
        merge_table = MergeTable(self._merges)
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self._added, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        def encode_pieces(pieces: pa.Array) -> pa.Array:
            words = []
            piece_offsets = [0]
            added_token_ids = {}
            for piece in pieces.to_pylist():
                for fragment in split_on_added_tokens(piece):
                    if fragment in self._added:
                        # Use a single-character word as a placeholder for the added token.
                        added_token_ids[len(words)] = self._added[fragment]
                        words.append("\0")
                    else:
                        words += [word for word, _ in pre_tokenize(normalize(fragment))]
                piece_offsets.append(len(words))
            offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
            code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
            symbols = self._symbols[0, code_points]
            symbols[offsets[1:] - 1] = self._symbols[1, code_points[offsets[1:] - 1]]
            symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
            ids, offsets = merge_table.merge(symbols, offsets)
            return to_list_array(offsets[piece_offsets], ids)

        return PieceEncoder(encode_pieces, word_start_byte_mask(self._added))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Join each row's tokens with spaces, skipping out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        unknown_idx = pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
        offsets -= np.searchsorted(unknown_idx, offsets)
        return pc.binary_join(to_list_array(offsets, tokens.drop_null()), " ")


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(WordBpe(tokenizer_path))


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode ``text`` and return ``doc_id`` and ``token_ids``, without adding special tokens."""
    bpe = _broadcast_tokenizer(docs_df, tokenizer_path)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slices(batches, SLICE_BYTES):
            ids = bpe.value.encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})

    texts_df = docs_df.select(document_id(), text_or_empty())
    return map_batches(texts_df, encode_batches, "doc_id long, token_ids array<int>")


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and ``decoded``, keeping special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    bpe = _broadcast_tokenizer(encoded_df, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in slices(batches, column="token_ids"):
            decoded = bpe.value.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    token_ids_df = encoded_df.select(document_id(), "token_ids")
    return map_batches(token_ids_df, decode_batches, "doc_id long, decoded string")


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass.

    Returns ``doc_id``, ``token_ids``, ``ids_sha256`` and ``decoded``. The checksum is computed over
    the ids as little-endian unsigned 32-bit integers.
    """
    bpe = _broadcast_tokenizer(docs_df, tokenizer_path)

    def round_trip_batches(batches: Batches) -> Batches:
        for batch in slices(batches, SLICE_BYTES):
            ids = bpe.value.encode(batch["text"])
            packed_ids = ids.values.to_numpy().astype("<u4")
            bounds = pairwise(ids.offsets.to_pylist())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": ids,
                    "ids_sha256": [
                        hashlib.sha256(packed_ids[a:b]).hexdigest() for a, b in bounds
                    ],
                    "decoded": bpe.value.decode(ids),
                }
            )

    schema = "doc_id long, token_ids array<int>, ids_sha256 string, decoded string"
    return map_batches(
        docs_df.select(document_id(), text_or_empty()), round_trip_batches, schema
    )
