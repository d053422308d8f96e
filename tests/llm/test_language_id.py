"""Test language identification for held-out accuracy, and its Bloom filter against exact sets."""

import re
import zlib
from random import Random

import pytest

from stakescope.llm import queries
from stakescope.llm.language_id import train_language_filter
from tests.llm.corpus import (
    assert_rows_equal,
    documents,
    make_edge_case_rows,
    generate_random_text,
    read_table_rows,
)


def get_byte_ngrams(text):
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    return [
        normalized[start : start + size]
        for size in (2, 3, 4)
        for start in range(len(normalized) - size + 1)
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct)


@pytest.mark.parametrize("slot_bits, tolerance", [(22, 0.001), (12, 0.04)])
def test_score_matches_known_ngram_fraction_despite_false_positives(
    spark, slot_bits, tolerance
):
    rng = Random(1)
    training_text = generate_random_text(rng, 300)
    text = "".join(rng.choices("abcdefgilmnorstuvÄ ,1", k=200_000))
    training_df = documents(spark, [(1, training_text, "xx")], "lang")
    model = train_language_filter(training_df, slot_bits=slot_bits)
    known_ngrams = set(get_byte_ngrams(training_text))
    known_fraction = sum(
        ngram in known_ngrams for ngram in get_byte_ngrams(text)
    ) / len(get_byte_ngrams(text))
    assert model.predict(documents(spark, [(1, text)])).first().score == pytest.approx(
        known_fraction, abs=tolerance
    )
    assert (model.grams.false_positive_rates()[0] > 0.3) == (slot_bits == 12)


def test_distinguishes_many_languages_despite_label_noise(spark):
    rng = Random(2)

    def generate_sentence(language_index):
        letters = [chr(0x430 + 2 * language_index + offset) for offset in range(4)]
        return "".join(rng.choices([*letters, " "], k=300))

    rows = [
        (n, generate_sentence(n % 12), f"l{(n if n % 25 else n + 1) % 12}")
        for n in range(600)
    ]
    model = train_language_filter(documents(spark, rows, "lang"))
    predictions_df = model.predict(
        documents(spark, [(n, generate_sentence(n).upper()) for n in range(12)])
    )
    assert_rows_equal(
        predictions_df.drop("score").collect(), [(n, f"l{n}") for n in range(12)]
    )


def test_handles_edge_case_rows_and_ties(spark):
    rows = [*make_edge_case_rows(), (1, "12 + 34 — 😀")]
    training_rows = [(*row, lang) for row in rows for lang in ("b", "a", None)]
    model = train_language_filter(documents(spark, training_rows, "lang"))
    predictions = model.predict(documents(spark, rows)).collect()
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_rows_equal(
        predictions,
        [
            (doc_id, "a" if has_letters else "und", float(has_letters))
            for doc_id, has_letters in letter_flags
        ],
    )
    assert model.predict(documents(spark, [])).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_filter(documents(spark, [], "lang"))
    assert model.predict(documents(spark, [(1, "words")])).collect() == [
        (1, "und", 0.0)
    ]
