"""Vectorized byte-pair encoding (BPE) merges on contiguous rank arrays.

Each word is stored as a row of parts and a row with the merge rank of each adjacent pair. Each
step finds the leftmost minimum rank, merges that pair and recomputes the two neighbouring ranks.
Words with the same number of parts are batched in one matrix and processed together.
"""

import heapq

import numpy as np

NO_MERGE = np.iinfo(np.int32).max
NO_PART = -1

# Scanning is quadratic in word length, so longer words use a heap of ranks instead.
MAX_SCAN_LENGTH = 64


class MergeTable:
    """BPE merge rules, built from rows of (left id, right id, merged id) in rank order."""

    def __init__(self, merges: np.ndarray):
        pairs = self._pair(merges[:, 0], merges[:, 1])
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_MERGE).astype(np.int32)
        self._rank_of_pair = {pair: rank for rank, pair in enumerate(pairs.tolist())}
        self._merged = merges[:, 2]

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self._pair(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_MERGE)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word of ``symbols``, delimited by ``offsets``; return token ids and offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(symbols), NO_PART, np.int32)
        is_short = lengths <= MAX_SCAN_LENGTH
        self._merge_short(symbols, starts[is_short], lengths[is_short], ids)
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            ids[start : start + length] = self._merge_long(
                symbols[start : start + length].tolist()
            )
        token_indices = np.flatnonzero(ids != NO_PART)
        return ids[token_indices], np.searchsorted(token_indices, offsets)

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Merge short words, writing each word's token ids to the start of its slice of ``ids``.

        Rows of parts are padded with ``NO_PART`` at both ends. Rank i is for parts i and i + 1.
        """
        max_width = lengths.max(initial=0)
        offsets = np.empty(0, np.int64)
        parts = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_offsets = starts[lengths == width]
            new_parts = np.full((len(new_offsets), width + 2), NO_PART, np.int32)
            new_parts[:, 1:-1] = symbols[new_offsets[:, None] + columns]
            offsets = np.concatenate([offsets, new_offsets])
            parts = np.concatenate([parts, new_parts])
            ranks = np.concatenate(
                [ranks, self._rank(new_parts[:, :-1], new_parts[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            done = min_ranks == NO_MERGE
            ids[offsets[done, None] + columns] = parts[done, 1:-1]
            offsets, parts, ranks, pos, min_ranks = (
                arr[~done] for arr in (offsets, parts, ranks, pos, min_ranks)
            )

            rows = np.arange(len(pos))
            keep_mask = np.arange(width + 2) != pos[:, None]
            parts = parts[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            parts[rows, pos] = merged = self._merged[min_ranks]
            ranks[rows, pos - 1] = self._rank(parts[rows, pos - 1], merged)
            ranks[rows, pos] = self._rank(merged, parts[rows, pos + 1])

    def _merge_long(self, parts: list[int]) -> list[int]:
        """Apply the same merges with a heap in O(n log n), leaving ``NO_PART`` for removed parts."""
        parts.append(NO_PART)
        prev_pos = list(range(-1, len(parts) - 1))
        next_pos = list(range(1, len(parts) + 1))

        def get_pair_rank(pos: int) -> int:
            if parts[pos] == NO_PART:
                return NO_MERGE
            return self._rank_of_pair.get(
                parts[pos] << 32 | parts[next_pos[pos]], NO_MERGE
            )

        heap = sorted((get_pair_rank(pos), pos) for pos in range(len(parts)))
        while heap[0][0] != NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                parts[pos], parts[next_pos[pos]] = int(self._merged[rank]), NO_PART
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(neighbour), neighbour))
        return parts[:-1]
