"""Bit-sliced Bloom filters, which test a key for membership in many sets with one lookup.

All sets use the same hash functions, and each slot has one bit per set. A filter's size depends
only on its parameters, not on the number of keys inserted, so it is safe to broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, pmod

from stakescope.llm.arrays import ODD_MULTIPLIER, Batches, mix64
from stakescope.llm.frames import map_batches

# Lookup table: row b holds the eight bits of byte b, least significant first.
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)

# A key filter takes 16 MB and rejects most non-members up to about 50 million inserted keys.
KEY_FILTER_SLOT_BITS = 24


def _slots(keys: np.ndarray, slot_bits: int, probes: int) -> Iterator[np.ndarray]:
    hashes = mix64(keys.view(np.uint64))
    for _ in range(probes):
        hashes *= ODD_MULTIPLIER
        yield (hashes >> (64 - slot_bits)).view(np.int64)


@dataclass(frozen=True)
class BitSlicedBloomFilter:
    """A multi-set Bloom filter that stores set ``s`` in bit ``s % 8`` of ``planes[s // 8]``."""

    planes: np.ndarray
    slot_bits: int
    probes: int

    def masks(self, keys: np.ndarray) -> np.ndarray:
        """Return a bitmask of candidate sets per plane and 64-bit key, with no false negatives."""
        masks = np.full((len(self.planes), len(keys)), 0xFF, np.uint8)
        for slots in _slots(keys, self.slot_bits, self.probes):
            masks &= self.planes.take(slots, axis=1)
        return masks

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each set from its fill ratio."""
        bit_counts = [
            np.bincount(plane, minlength=256) @ BITS_OF_BYTE for plane in self.planes
        ]
        return (np.concatenate(bit_counts) / (1 << self.slot_bits)) ** self.probes


def build_filter(
    members_df: DataFrame, sets: int, slot_bits: int, probes: int
) -> BitSlicedBloomFilter:
    """Build a filter from rows of a 64-bit ``key`` and the index of a ``set`` that contains it.

    The filter takes ``2 ** slot_bits`` bytes per eight sets. Its 64-bit words are aggregated on the
    executors, so only the merged words are collected to the driver.
    """

    def set_bits(batches: Batches) -> Batches:
        for batch in batches:
            plane, bit = np.divmod(batch["set"].to_numpy().astype(np.int64), 8)
            for slots in _slots(batch["key"].to_numpy(), slot_bits, probes):
                word, byte = np.divmod((plane << slot_bits) + slots, 8)
                yield pa.record_batch({"word": word, "bits": 1 << (8 * byte + bit)})

    words = (
        map_batches(members_df.select("key", "set"), set_bits, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    planes = np.zeros((max(1, -(-sets // 8)), 1 << slot_bits), np.uint8)
    planes.reshape(-1).view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
    return BitSlicedBloomFilter(planes, slot_bits, probes)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter for a single set of 64-bit hashes, sharded across eight bit slices."""

    slices: BitSlicedBloomFilter

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeyFilter":
        members_df = keys_df.toDF("key").withColumn("set", pmod("key", 8))
        return cls(
            build_filter(members_df, sets=8, slot_bits=KEY_FILTER_SLOT_BITS, probes=2)
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return self.slices.masks(keys)[0] >> (keys & 7) & 1 == 1


def split_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose 64-bit ``key`` may be in ``keys_df`` and definite non-matches.

    Only the candidates need to be joined with ``keys_df``, so the other rows avoid the shuffle.
    ``key`` must not be null, and each output scans ``df`` separately.
    """
    broadcast_filter = df.sparkSession.sparkContext.broadcast(KeyFilter.of(keys_df))

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(broadcast_filter.value.may_hold(hashes.to_numpy()))

    return df.filter(might_contain(key)), df.filter(~might_contain(key))
