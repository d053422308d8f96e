"""Detect benchmark contamination in training documents using winnowing.

The minimum k-gram hash in each window of t words is kept as a fingerprint (Schleimer, Wilkerson
and Aiken, 2003). Two texts that share t consecutive words therefore share a fingerprint at the
same position within those words. Each fingerprint carries its surrounding words, so matches are
extended directly in the join and the full texts are never shuffled.

A fixed-size Bloom filter drops most fingerprints that are not in the benchmark. It is only a
pre-filter: the join determines the matches, so results are exact for a benchmark of any size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    equal_null,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    zip_with,
)

from stakescope.llm.arrays import (
    Batches,
    HashedWords,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    slices,
)
from stakescope.llm.bloom import KeyFilter, split_by_keys
from stakescope.llm.frames import (
    DOCUMENT_KEY,
    bind_once,
    document_id,
    to_keyed_rows,
    map_batches,
    text_hash,
    text_or_empty,
)
from stakescope.operators.joins import join_null_safe
from stakescope.scratch import materialize_to_parquet

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_BYTES = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

# A seed is a fingerprint with its word position and context: ``before`` holds the preceding words,
# nearest first, and ``onward`` holds the words starting at that position.
SEED_SCHEMA = "fingerprint long, position long, before array<long>, onward array<long>"
SEEDS_SCHEMA = f"seeds array<struct<{SEED_SCHEMA}>>"


def _guarantee_threshold(match_lengths: np.ndarray, window: int) -> np.ndarray:
    """Return the guarantee threshold t for each required match length.

    Lengths below ``window`` are rounded down to a power of two to limit the distinct thresholds.
    """
    return np.where(
        match_lengths == window,
        window,
        1 << np.log2(np.maximum(match_lengths, 1)).astype(np.int64),
    )


def winnow(words: HashedWords, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and fingerprints, with at least one in every window of ``threshold`` words.

    Ties go to the rightmost k-gram, so the selection depends only on the words in the window.
    """
    gram_length = (2 * threshold + 2) // 3
    gram_hashes = words.grams(gram_length)
    min_hashes = gram_hashes.copy()
    min_offsets = np.zeros(len(gram_hashes), np.int32)
    for shift in range(1, threshold - gram_length + 1):
        np.putmask(
            min_offsets[:-shift], gram_hashes[shift:] <= min_hashes[:-shift], shift
        )
        np.minimum(min_hashes[:-shift], gram_hashes[shift:], out=min_hashes[:-shift])
    starts = np.flatnonzero(words.remaining() >= threshold)
    word_idx = starts + min_offsets[starts]
    word_idx = word_idx[np.diff(word_idx, prepend=-1) != 0]
    return word_idx, gram_hashes[word_idx].view(np.int64) ^ threshold


def _extract_seeds(
    words: HashedWords, selections: Sequence[tuple[np.ndarray, np.ndarray]], window: int
) -> pa.Array:
    """Return the seeds of each text, with enough context to cover a window in either direction."""
    word_idx, fingerprints = np.concatenate(
        [np.empty((2, 0), np.int64), *selections], axis=1
    )
    order = np.argsort(word_idx, kind="stable")
    word_idx = word_idx[order]
    fingerprints = fingerprints[order]
    seed_offsets = np.searchsorted(word_idx, words.offsets)
    text_idx = segment_ids(seed_offsets)
    positions = word_idx - words.offsets[text_idx]

    def gather_context(starts: np.ndarray, step: int, counts: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(counts)
        return to_list_array(
            offsets,
            words.hashes[
                starts[segment_ids(offsets)] + step * segment_positions(offsets)
            ].view(np.int64),
        )

    seeds = {
        "fingerprint": fingerprints,
        "position": positions,
        "before": gather_context(word_idx - 1, -1, np.minimum(positions, window - 1)),
        "onward": gather_context(
            word_idx, 1, np.minimum(words.offsets[text_idx + 1] - word_idx, window)
        ),
    }
    return to_list_array(seed_offsets, pa.record_batch(seeds).to_struct_array())


def _item_seeds(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Return one row per item and distinct seed, with the required match length in ``needed``."""

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slices(batches):
            words = hash_words(batch["text"], WORD_BYTES)
            match_lengths = np.minimum(np.diff(words.offsets), window)
            thresholds = _guarantee_threshold(match_lengths, window)
            item_idx = segment_ids(words.offsets)
            selections = []
            for threshold in np.unique(thresholds).tolist():
                word_idx, fingerprints = winnow(words, threshold)
                uses_threshold = thresholds[item_idx[word_idx]] == threshold
                selections.append(
                    (word_idx[uses_threshold], fingerprints[uses_threshold])
                )
            columns = [
                batch["item_id"],
                match_lengths,
                thresholds,
                _extract_seeds(words, selections, window),
            ]
            yield pa.record_batch(columns, ["item_id", "needed", "guarantee", "seeds"])

    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    schema = f"item_id string, needed long, guarantee long, {SEEDS_SCHEMA}"
    return (
        map_batches(
            benchmark_df.select(item_id, text_or_empty()), fingerprint_batches, schema
        )
        .select("item_id", "needed", "guarantee", inline("seeds"))
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
        .drop("position")
        .distinct()
    )


def _document_seeds(
    docs_df: DataFrame, item_seeds_df: DataFrame, window: int
) -> DataFrame:
    """Return one row per document, with the seeds that pass the benchmark's Bloom filter."""
    thresholds = [
        row.guarantee for row in item_seeds_df.select("guarantee").distinct().collect()
    ]
    broadcast_filter = docs_df.sparkSession.sparkContext.broadcast(
        KeyFilter.of(item_seeds_df.select("fingerprint"))
    )

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slices(batches):
            words = hash_words(batch["text"], WORD_BYTES)
            selections = []
            for threshold in thresholds:
                word_idx, fingerprints = winnow(words, threshold)
                is_candidate = broadcast_filter.value.may_hold(fingerprints)
                selections.append((word_idx[is_candidate], fingerprints[is_candidate]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_words": np.diff(words.offsets),
                    "seeds": _extract_seeds(words, selections, window),
                }
            )

    texts_df = docs_df.select(document_id(), text_hash(), text_or_empty())
    return map_batches(
        texts_df,
        fingerprint_batches,
        f"doc_id long, text_hash long, n_words long, {SEEDS_SCHEMA}",
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(left_col, right_col, lambda a, b: equal_null(a, b))
    return array_position(array_append(is_equal, False), False) - 1


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently, which preserves the union of the spans.
    """

    def merge_spans(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return bind_once(
        starts,
        lambda sorted_starts: bind_once(
            ends, lambda sorted_ends: merge_spans(sorted_starts, sorted_ends)
        ),
    )


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. ASCII
    case and punctuation are ignored, and words are compared by 64-bit hash. The result has
    ``doc_id``, ``text_hash``, ``n_words``, the matched ``spans`` (zero-based, end exclusive),
    ``n_hit``, the lexicographically sorted ``item_ids``, and ``contaminated``, which is true when
    there are matches and they cover at least ``min_percent`` percent of the words.

    Each input row produces one output row, even if its id is null or duplicated. Null and empty
    texts have no words, long texts are not truncated, and extra columns are ignored. Item ids are
    deduplicated, and a null ``item_id`` is treated as an empty string. An empty benchmark produces
    no matches.
    """
    item_seeds_df = materialize_to_parquet(_item_seeds(benchmark_df, window))
    doc_seeds_df = _document_seeds(docs_df, item_seeds_df, window)
    indexed_docs_df = materialize_to_parquet(
        doc_seeds_df.withColumn("row_id", monotonically_increasing_id())
    )
    matches_df = (
        indexed_docs_df.select("row_id", inline("seeds"))
        .join(item_seeds_df, "fingerprint")
        .withColumns(
            {
                "start": col("position")
                - _common_prefix_length("before", "item_before"),
                "end": col("position") + _common_prefix_length("onward", "item_onward"),
            }
        )
        .filter(col("end") - col("start") >= col("needed"))
        .groupBy("row_id")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    contaminated_expr = f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"
    return (
        indexed_docs_df.join(matches_df, "row_id", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            coalesce(_merged(col("spans")), array()).alias("spans"),
            coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        )
        .withColumn(
            "n_hit",
            expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
        .withColumn("contaminated", expr(contaminated_expr))
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    contamination_df = find_contamination(docs_df, benchmark_df, window, min_percent)
    contaminated_keys_df = materialize_to_parquet(
        contamination_df.filter("contaminated").select(*DOCUMENT_KEY).distinct()
    )
    candidates_df, clean_df = split_by_keys(
        docs_df, text_hash(), contaminated_keys_df.select("text_hash")
    )
    false_positives_df = join_null_safe(
        to_keyed_rows(candidates_df), contaminated_keys_df, DOCUMENT_KEY, "left_anti"
    )
    return clean_df.union(false_positives_df.select("row.*"))
