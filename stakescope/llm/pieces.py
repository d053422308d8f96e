"""Tokenize text in pieces, caching the token ids so that repeated words are encoded once."""

import os
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from stakescope.llm.arrays import (
    LOW_BYTE_MASKS,
    MEGABYTE,
    ODD_MULTIPLIER,
    sliding_uint64,
    to_list_array,
    mix64,
    get_text_buffers,
)

# Each worker's cache uses 8 MB for hash slots and, by default, 32 MB for token ids and keys.
CACHE_SLOT_BITS = 21
CACHED_ID_BYTES = 32 * MEGABYTE
LONGEST_CACHED = 23

# Encoding needs tens of bytes of working memory per input byte in a slice.
SLICE_BYTES = MEGABYTE // 2

# UTF-8 lead bytes of non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def word_start_byte_mask(added_tokens: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte values that cannot start whitespace or an added token."""
    mask = np.arange(256) > ord(" ")
    mask[[*WIDE_SPACE_LEADS, *(token.encode()[0] for token in added_tokens)]] = False
    return mask


def piece_start_mask(data: np.ndarray, word_start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a word-start byte, with an extra entry for the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & word_start_mask.take(data[1:])
    return mask


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the strings between consecutive ``offsets``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


class PieceEncoder:
    """Splits texts using ``piece_start_mask`` and encodes only the pieces that are not cached.

    ``encode_pieces`` must return the same ids for a whole text as for its pieces in sequence. Each
    cache slot stores only a row index. The row stores the token ids, keyed by the raw bytes of a
    short piece, so hash collisions cannot cause false hits. Rows are appended in place, and the
    cache is cleared once they exceed ``max_cache_bytes``.
    """

    def __init__(
        self,
        encode_pieces: Callable[[pa.Array], pa.Array],
        word_start_mask: np.ndarray,
        max_cache_bytes: int | None = None,
    ):
        self._encode_pieces = encode_pieces
        self._openers = word_start_mask
        self._cached_bytes = (
            CACHED_ID_BYTES if max_cache_bytes is None else max_cache_bytes
        )
        self._forget()

    def _forget(self) -> None:
        """Reset the cache, pointing every slot to sentinel row 0, which has no ids and never matches."""
        self._slots = np.zeros(1 << CACHE_SLOT_BITS, np.int32)
        self._keys, self._offsets, self._ids = (
            array("Q", [0, 0, 0]),
            array("i", [0, 0]),
            array("i"),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        used_bytes = sum(
            len(arr) * arr.itemsize for arr in (self._keys, self._offsets, self._ids)
        )
        if used_bytes > self._cached_bytes:
            self._forget()
        offsets, data = get_text_buffers(texts)
        is_boundary = piece_start_mask(data, self._openers)
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        rows = self._rows(data, piece_offsets)
        ids = to_list_array(np.asarray(self._offsets), np.asarray(self._ids)).take(rows)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)], ids.values
        )

    def _rows(self, data: np.ndarray, piece_offsets: np.ndarray) -> np.ndarray:
        """Return the cache row index of each piece, encoding and appending any cache misses."""
        starts = piece_offsets[:-1]
        lengths = np.diff(piece_offsets)
        windows = sliding_uint64(data)
        key = [
            windows[np.minimum(starts + offset, len(data) - 1)]
            & LOW_BYTE_MASKS[(lengths - offset).clip(0, 8)]
            for offset in (0, 8, 16)
        ]
        key[2] |= lengths.view(np.uint64) << 56
        hashes = (key[2] * ODD_MULTIPLIER + key[1]) * ODD_MULTIPLIER + key[0]
        slots = (mix64(hashes) >> (64 - CACHE_SLOT_BITS)).view(np.int64)
        rows = self._slots.take(slots)
        cached_key = np.asarray(self._keys).reshape(-1, 3).take(rows, axis=0).T
        is_cacheable = lengths <= LONGEST_CACHED
        is_hit = (
            is_cacheable
            & (cached_key[0] == key[0])
            & (cached_key[1] == key[1])
            & (cached_key[2] == key[2])
        )

        misses = np.flatnonzero(~is_hit)
        new_pieces = cut(data, piece_offsets).take(misses).dictionary_encode()
        encoded = self._encode_pieces(new_pieces.dictionary)
        dict_indices = new_pieces.indices.to_numpy()
        keys = np.empty((len(encoded), 3), np.uint64)
        keys[dict_indices] = np.column_stack([part[misses] for part in key])
        rows[misses] = self._append(keys, encoded) + dict_indices
        cacheable_misses = misses[is_cacheable[misses]]
        self._slots[slots[cacheable_misses]] = rows[cacheable_misses]
        return rows

    def _append(self, keys: np.ndarray, encoded: pa.ListArray) -> int:
        """Append a row for each key and its token ids, and return the index of the first new row."""
        first_row = len(self._offsets) - 1
        end_offsets = len(self._ids) + np.cumsum(
            encoded.value_lengths().to_numpy(), dtype=np.int32
        )
        self._keys.frombytes(keys.tobytes())
        self._offsets.frombytes(end_offsets.tobytes())
        self._ids.frombytes(encoded.flatten().cast(pa.int32()).to_numpy().tobytes())
        return first_row
