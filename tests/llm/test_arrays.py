"""Test the shared array and DataFrame helpers against plain Python implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stakescope.llm.arrays import (
    NOT_WHITE_SPACE,
    hash_words,
    slices,
    preaggregate_counts,
)
from stakescope.llm.bloom import build_filter, split_by_keys
from stakescope.llm.frames import collect_most_frequent
from tests.llm.corpus import ascii_lower, split_on_whitespace
from tests.rows import frame


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAé\0 \n", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = hash_words(pa.array(["skipped", *texts], pa.string())[1:], NOT_WHITE_SPACE)
    expected = [split_on_whitespace(ascii_lower(text)) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = words.hashes.tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_slices_preserve_rows_and_stay_near_target_size():
    texts = ["x" * 30, None, "", "y" * 500, *["z" * 40] * 10]
    chunks = [
        batch["text"].to_pylist()
        for batch in slices([pa.record_batch({"text": texts})], 100)
    ]
    assert sum(chunks, []) == texts and max(map(len, chunks)) <= 3


def test_preaggregated_counts_sum_to_totals_across_flushes():
    arrays = list(np.random.default_rng(0).integers(-60, 60, (40, 25)))
    batches = list(preaggregate_counts(arrays, most_keys=50))
    totals = Counter()
    for batch in batches:
        totals.update(dict(zip(*batch.to_pydict().values())))
    assert len(batches) > 1 and totals == Counter(np.concatenate(arrays).tolist())


def test_collect_most_frequent_never_exceeds_limit(spark):
    counts_df = frame(spark, enumerate([90, 40, 7, 7, 7, 1]), "key long, count long")
    top_keys = [
        sorted(collect_most_frequent(counts_df, limit)["key"].to_pylist())
        for limit in (0, 4, 6)
    ]
    assert top_keys == [[], [0, 1], [0, 1, 2, 3, 4, 5]]


def test_bloom_filter_has_no_false_negatives_and_estimates_false_positive_rate(spark):
    members_df = spark.range(6_000).selectExpr("id AS key", "id % 10 AS set")
    bloom_filter = build_filter(members_df, sets=10, slot_bits=11, probes=2)
    keys = np.arange(60_000)
    might_contain = np.unpackbits(bloom_filter.masks(keys), axis=0, bitorder="little")
    assert might_contain[keys[:6_000] % 10, keys[:6_000]].all()
    assert np.allclose(
        might_contain[:, 6_000:].mean(axis=1),
        bloom_filter.false_positive_rates(),
        atol=0.01,
    )


def test_split_by_keys_preserves_rows_with_few_false_positives(spark):
    df = spark.range(-3_000, 3_000)
    splits = split_by_keys(df, df["id"], df.filter("id % 10 = 0"))
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(-3_000, 3_000))
    assert all(key % 10 for key in unmatched_ids) and len(candidate_ids) < 610
