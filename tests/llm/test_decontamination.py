"""Test winnowing-based decontamination against a brute-force search for every benchmark n-gram."""

import re
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest

from stakescope.llm import bloom
from stakescope.llm.arrays import hash_words
from stakescope.llm.decontamination import (
    WORD_BYTES,
    drop_contaminated,
    find_contamination,
    winnow,
)
from tests.llm.corpus import (
    ascii_lower,
    assert_rows_equal,
    documents,
    make_edge_case_rows,
    generate_random_text,
    add_conflicting_columns,
)
from tests.rows import frame


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[words[start : start + 13]].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids), 20 * len(
            hit_positions
        ) >= max(len(words), 1)


def benchmark(spark, items):
    return add_conflicting_columns(frame(spark, items, "item_id long, text string"))


def verdicts(spark, rows, items):
    for row in find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect():
        hit_positions = [pos for span in row.spans for pos in range(*span)]
        assert len(hit_positions) == row.n_hit
        yield row.doc_id, row.n_words, hit_positions, row.item_ids, row.contaminated


@pytest.mark.parametrize("guarantee", [1, 2, 4, 8, 13])
def test_every_span_of_guaranteed_length_contains_a_fingerprint(guarantee):
    positions, _ = winnow(
        hash_words(pa.array([generate_random_text(Random(0), 900)]), WORD_BYTES),
        guarantee,
    )
    window_size = guarantee - (2 * guarantee + 2) // 3 + 1
    assert all(
        set(positions) & set(range(start, start + window_size))
        for start in range(901 - guarantee)
    )
    assert len(positions) <= 1.15 * 900 * 2 / (window_size + 1)


@pytest.mark.parametrize("filter_bits", [3, 24])
def test_hits_match_brute_force_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(bloom, "KEY_FILTER_SLOT_BITS", filter_bits)
    rng = Random(4)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B,"], [5, 1], k=num_words))

    items = [(n, generate_random_text(rng, n)) for n in range(30)] + [
        (40 + n, generate_repetitive_text(18)) for n in range(4)
    ]
    items += [
        (None, generate_random_text(rng, 15)),
        (9, generate_random_text(rng, 20)),
        items[20],
        (50, None),
        (51, "?!"),
    ]
    rows = make_edge_case_rows() + [
        (200 + n, generate_repetitive_text(60)) for n in range(20)
    ]
    for doc_id in range(150):
        sampled_items = [
            (rng.choice(items)[1] or "").upper().split()
            for _ in range(rng.randrange(4))
        ]
        excerpts = [
            words[rng.choice([0, 0, 3]) :][: rng.choice([12, 13, 40])]
            for words in sampled_items
        ]
        parts = map(" - ".join, excerpts)
        rows.append(
            (doc_id, f" {generate_random_text(rng, rng.randrange(3))}\n".join(parts))
        )
    assert_rows_equal(
        verdicts(spark, rows, items), brute_force_contamination(rows, items)
    )


def test_drops_rows_at_five_percent_threshold_and_leaves_others_unchanged(spark):
    item = generate_random_text(Random(1), 13)
    rows = [
        (1, f"{item} {'w ' * 247}"),
        (1, f"{item} {'w ' * 248}"),
        (None, item),
        (None, None),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows * 2), benchmark(spark, [(0, item)])
    )
    assert_rows_equal(
        clean_df.collect(), documents(spark, [rows[1], rows[3]] * 2).collect()
    )


def test_keeps_clean_rows_despite_bloom_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "KEY_FILTER_SLOT_BITS", 3)
    item = generate_random_text(Random(-1), 13)
    clean_rows = [(n, generate_random_text(Random(n), 20)) for n in range(2, 60)]
    rows = clean_rows + [(n, f"{text} {item}") for n, text in clean_rows]
    clean_df = drop_contaminated(documents(spark, rows), benchmark(spark, [(0, item)]))
    assert_rows_equal(clean_df.collect(), documents(spark, clean_rows).collect())


def test_handles_empty_documents_or_benchmark(spark):
    assert list(verdicts(spark, [], [(1, "an item")])) == []
    assert list(verdicts(spark, [(1, "two words")], [])) == [(1, 2, [], [], False)]
