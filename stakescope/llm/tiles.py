"""Shingle sets and their pairwise comparison within one tile of the Jaccard similarity join.

A set's signature is a bitmap in which each shingle hash sets one bit. Each bit that differs
between two signatures implies a shingle present in only one set, so the Hamming distance gives an
upper bound on the overlap (Sandes, Teodoro and Melo, 2017). This prunes most candidate pairs
before the exact intersection is computed.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stakescope.llm.arrays import NOT_WHITE_SPACE, hash_segments, hash_words, slices

BITS_PER_SHINGLE = 4
LINKS = "a long, b long, n_shared long, n_union long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match when the Jaccard similarity of their word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text with at least one word but fewer than ``shingle_words`` forms a single shingle.
        """
        words = hash_words(texts, NOT_WHITE_SPACE)
        ngrams = words.grams(self.shingle_words).view(np.int64)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(ngrams[start : end - self.shingle_words + 1])
                shingle_sets.append(
                    shingles[np.append(True, shingles[1:] != shingles[:-1])]
                )
            else:
                full_text_hash = hash_segments(
                    words.hashes[start:end], np.array([0, end - start])
                )
                shingle_sets.append(full_text_hash[: end - start].view(np.int64))
        return shingle_sets

    def suffices(self, n_shared, size_sum):
        """Check the Jaccard threshold, given the intersection size and the sum of both set sizes."""
        return 100 * n_shared >= self.percent * (size_sum - n_shared)


def build_bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, sized for the largest set."""
    log2_width = max(6, (BITS_PER_SHINGLE * max(map(len, sets)) - 1).bit_length())
    bits = np.zeros((len(sets), 1 << log2_width), bool)
    for row, shingles in zip(bits, sets):
        row[shingles & (len(row) - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def overlap_upper_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
):
    """Return an upper bound on the intersection size of set ``probe`` with each candidate."""
    hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
        axis=1, dtype=np.int64
    )
    min_symmetric_diff = np.maximum(hamming, np.abs(sizes[candidates] - sizes[probe]))
    return (sizes[candidates] + sizes[probe] - min_symmetric_diff) // 2


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the exact intersection size of two sorted arrays."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def compare_tile(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Find similar texts within one block or across two, as ``LINKS`` edges between their labels.

    Pairs with the same ``label`` are already connected and are skipped, as are pairs where neither
    row belongs to the tile's size band (``at_home``). With ``spanning``, each new edge also merges
    the components of its labels, so the result is a spanning forest with fewer edges than rows.
    """
    tile = tile.sort_by(
        [("block", "ascending"), ("is_hub", "descending"), ("node", "ascending")]
    )
    sets = [
        s for batch in slices(tile.to_batches()) for s in similarity.sets(batch["text"])
    ]
    sizes = np.array([len(s) for s in sets])
    bitmaps = build_bitmap_signatures(sets)
    labels, in_band, blocks = (
        tile[name].to_numpy() for name in ("label", "at_home", "block")
    )
    components = labels.copy()
    first_block_size = np.count_nonzero(blocks == blocks[0])

    edges = []
    for i in range(first_block_size):
        candidates = np.arange(
            i + 1 if first_block_size == len(sets) else first_block_size, len(sets)
        )
        candidates = candidates[
            (components[candidates] != components[i])
            & (in_band[i] | in_band[candidates])
        ]
        upper_bounds = overlap_upper_bounds(bitmaps, sizes, i, candidates)
        for j in candidates[
            similarity.suffices(upper_bounds, sizes[i] + sizes[candidates])
        ]:
            if components[j] == components[i]:
                continue
            n_shared = overlap(sets[i], sets[j])
            size_sum = sizes[i] + sizes[j]
            if similarity.suffices(n_shared, size_sum):
                edges.append((*sorted(labels[[i, j]]), n_shared, size_sum - n_shared))
                if spanning:
                    components[components == components[j]] = components[i]
    columns = np.array(edges, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), ["a", "b", "n_shared", "n_union"])
