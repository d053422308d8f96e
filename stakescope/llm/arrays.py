"""Vectorized helpers for processing batches of text directly on Arrow buffers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

MEGABYTE = 1 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
NOT_WHITE_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])


def slices(batches: Batches, size: int = MEGABYTE, column: str = "text") -> Batches:
    """Split batches at row boundaries so that ``column`` holds about ``size`` bytes or list items.

    This bounds a task's working memory by ``size`` and its longest row, regardless of input size.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64) // size
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            if end > start:
                yield batch.slice(start, end - start)


def with_memory_release(batches: Batches) -> Batches:
    """Yield ``batches``, then release unused Arrow memory to the operating system.

    Python workers are reused across tasks, and would otherwise retain their peak memory while idle.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and UTF-8 bytes of the texts. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash that distributes uint64 values uniformly."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each segment of uint64 ``values``."""
    salts = mix64(np.arange(1, np.diff(offsets).max(initial=0) + 1, dtype=np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix64(values ^ salts[segment_positions(offsets)]), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


class HashedWords(NamedTuple):
    """The 64-bit hash and 8-byte prefix of each word in a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    openings: np.ndarray
    offsets: np.ndarray

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words at each position.

        Use ``remaining`` to exclude n-grams that run past the end of their text.
        """
        ngram_hashes = self.hashes.copy()
        for shift in range(1, length):
            ngram_hashes *= ODD_MULTIPLIER
            ngram_hashes[:-shift] += self.hashes[shift:]
        return mix64(ngram_hashes)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.hashes)
        )


def hash_words(texts: pa.Array, word_byte_mask: np.ndarray) -> HashedWords:
    """Lowercase ASCII letters and hash each word: a maximal run of bytes in ``word_byte_mask``."""
    offsets, data = get_text_buffers(pc.ascii_lower(texts))
    is_word_byte = word_byte_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    windows = sliding_uint64(data)
    prefixes = windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes)
    long_word_idx = np.flatnonzero(lengths > 8)
    block_offsets = lengths_to_offsets((lengths[long_word_idx] - 1) // 8)
    word_idx = long_word_idx[segment_ids(block_offsets)]
    byte_offsets = 8 + 8 * segment_positions(block_offsets)
    tail_blocks = (
        windows[starts[word_idx] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    hashes[long_word_idx] += hash_segments(tail_blocks, block_offsets)
    hashes = mix64(hashes + lengths.view(np.uint64))
    return HashedWords(hashes, prefixes, np.searchsorted(starts, offsets))


def batch_by_weight(
    items: Iterable, weight_fn: Callable[[Any], int], target_weight: int
) -> Iterator[list]:
    """Batch consecutive items until they reach ``target_weight``; the last batch may fall short."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= target_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def preaggregate_counts(
    arrays: Iterable[np.ndarray], most_keys: int = 2_000_000, least: int = 1
) -> Batches:
    """Pre-aggregate 64-bit keys into ``key`` and ``count`` rows before a shuffle.

    The buffer is flushed whenever it reaches ``most_keys`` distinct keys, and at the end of the
    input. Each flush drops partial counts below ``least``.
    """

    def to_batches(keys: np.ndarray, counts: np.ndarray) -> Batches:
        is_frequent = counts >= least
        return pa.table(
            {"key": keys[is_frequent], "count": counts[is_frequent]}
        ).to_batches(1 << 16)

    empty = np.empty(0, np.int64)
    keys, counts = empty, empty
    for batch in batch_by_weight(arrays, len, most_keys // 2):
        batch_keys, batch_counts = np.unique(
            np.concatenate(batch).view(np.int64), return_counts=True
        )
        indices = np.searchsorted(keys, batch_keys)
        exists = indices < len(keys)
        exists[exists] = keys[indices[exists]] == batch_keys[exists]
        counts[indices[exists]] += batch_counts[exists]
        keys = np.insert(keys, indices[~exists], batch_keys[~exists])
        counts = np.insert(counts, indices[~exists], batch_counts[~exists])
        if len(keys) >= most_keys:
            yield from to_batches(keys, counts)
            keys, counts = empty, empty
    yield from to_batches(keys, counts)
