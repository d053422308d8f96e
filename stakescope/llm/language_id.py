"""Language identification based on the byte n-grams typical of each language.

A single lookup in a bit-sliced Bloom filter returns a bitmask of all languages containing an
n-gram. Counting the set bits per language gives the fraction of a text's n-grams that each one
matches. Fuller filters produce more false positives, so the fractions are corrected for the false
positive rate before the highest is chosen.

Each row is predicted independently from its full text, so null ids and duplicate rows pass through
and other columns are ignored. Ties go to the language that sorts first. The result is ``und`` with
a score of 0 for null texts, texts without letters, and all texts if no language was learned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull

from stakescope.llm.arrays import (
    LOW_BYTE_MASKS,
    Batches,
    sliding_uint64,
    segment_ids,
    slices,
    preaggregate_counts,
    get_text_buffers,
)
from stakescope.llm.bloom import BITS_OF_BYTE, BitSlicedBloomFilter, build_filter
from stakescope.llm.frames import count_keys, document_id, map_batches, text_or_empty

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
MAX_LANGUAGES = 256

# Kept small because several intermediate arrays each take eight bytes per byte of text.
SLICE_BYTES = 1 << 16

# Lookup table that maps every non-letter ASCII byte to a space.
LETTERS_ONLY = np.array(
    [b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8
)


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams, along with the index of the text each n-gram comes from.

    N-grams are extracted from the lower-cased words, with a single space before and after each.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    offsets, data = get_text_buffers(padded)
    data = LETTERS_ONLY.take(data)
    text_ids = segment_ids(offsets)
    keep_mask = np.append(True, (data[1:] != 0x20) | (data[:-1] != 0x20))
    keep_mask[offsets[:-1]] = True
    windows = sliding_uint64(data[keep_mask])
    text_ids = text_ids[keep_mask]
    for start in range(0, len(text_ids), 2 * SLICE_BYTES):
        for length in NGRAM_SIZES:
            end_text_ids = text_ids[start + length - 1 :][: 2 * SLICE_BYTES]
            chunk = slice(start, start + len(end_text_ids))
            same_text = text_ids[chunk] == end_text_ids
            yield (windows[chunk] & LOW_BYTE_MASKS[length])[same_text].view(
                np.int64
            ), end_text_ids[same_text]


@dataclass(frozen=True)
class LanguageFilter:
    """The learned ``languages``, sorted, and a Bloom filter with one n-gram set per language."""

    languages: list[str]
    grams: BitSlicedBloomFilter

    def shares(self, texts: pa.Array, fp_rates: np.ndarray) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        mask_counts = np.zeros((len(self.grams.planes), len(texts) * 256))
        for ngrams, text_ids in _iter_ngrams(texts):
            for plane_counts, masks in zip(mask_counts, self.grams.masks(ngrams)):
                plane_counts += np.bincount(
                    text_ids * 256 + masks, minlength=len(plane_counts)
                )
        mask_counts = mask_counts.reshape(-1, len(texts), 256)
        hits = np.hstack(mask_counts @ BITS_OF_BYTE)
        hit_rates = hits / np.maximum(mask_counts[0].sum(axis=1, keepdims=True), 1)
        return ((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9))[
            :, : len(self.languages)
        ]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred`` and ``score`` (matching n-gram fraction)."""
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        labels = [*self.languages, UNDETERMINED]
        fp_rates = self.grams.false_positive_rates()

        def predict_batches(batches: Batches) -> Batches:
            for batch in slices(batches, SLICE_BYTES):
                has_letter = np.asarray(pc.match_substring_regex(batch["text"], r"\pL"))
                undetermined_scores = np.where(has_letter, -np.inf, np.inf)
                scores = model_bc.value.shares(batch["text"], fp_rates)
                scores = np.column_stack([scores, undetermined_scores])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": pa.array(labels).take(scores.argmax(axis=1)),
                        "score": scores.max(axis=1).clip(0, 1) * has_letter,
                    }
                )

        texts = docs.select(document_id(), text_or_empty())
        return map_batches(
            texts, predict_batches, "doc_id long, lang_pred string, score double"
        )


def train_language_filter(
    docs: DataFrame, min_ratio: float = 0.25, slot_bits: int = 22, num_hashes: int = 2
) -> LanguageFilter:
    """Train a language filter on the ``text`` of all rows with a non-null ``lang``.

    An n-gram is assigned to a language if its rate there is at least ``min_ratio`` of its highest
    rate in any language; otherwise quotations and label noise would put every n-gram in every
    language. The filter takes ``2 ** slot_bits`` bytes per eight languages and supports up to
    ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(col("lang").cast("string"), text_or_empty()).filter(
        isnotnull("lang")
    )
    lang_rows = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in lang_rows)

    def iter_keys(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slices(batches, SLICE_BYTES):
            lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for ngrams, text_ids in _iter_ngrams(batch["text"]):
                yield ngrams * MAX_LANGUAGES + lang_ids[text_ids]

    counts = count_keys(
        labelled, lambda batches: preaggregate_counts(iter_keys(batches))
    ).selectExpr(
        f"key div {MAX_LANGUAGES} AS key", f"key % {MAX_LANGUAGES} AS set", "count"
    )
    # The broadcast totals and each n-gram's window partition have at most one row per language.
    totals = counts.groupBy("set").agg(F.sum("count").alias("total"))
    typical_ngrams = (
        counts.join(broadcast(totals), "set")
        .withColumn("rate", col("count") / col("total"))
        .withColumn("highest", F.max("rate").over(Window.partitionBy("key")))
        .filter(col("rate") >= min_ratio * col("highest"))
    )
    return LanguageFilter(
        languages, build_filter(typical_ngrams, len(languages), slot_bits, num_hashes)
    )
