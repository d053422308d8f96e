"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stakescope.llm import bloom, jaccard, tiles
from stakescope.llm.tiles import SimilarityConfig
from tests.llm.corpus import (
    ascii_lower,
    assert_rows_equal,
    documents,
    make_edge_case_rows,
    generate_random_text,
    split_on_whitespace,
)


def get_shingles(text, length=5):
    words = tuple(split_on_whitespace(ascii_lower(text)))
    return {
        words[start : start + length]
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    for a, b in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= similarity.percent * union_size
        ):
            yield a, b, intersection_size, union_size


def brute_force_duplicate_groups(rows, similarity):
    groups = [{index} for index in range(len(rows))]
    for a, b, *_ in brute_force_similar_pairs([text for _, text in rows], similarity):
        for member in (merged := groups[a] | groups[b]):
            groups[member] = merged
    for (doc_id, text), group in zip(rows, groups):
        min_doc_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(get_shingles(text, similarity.shingle_words)), min_doc_id


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_random_text(rng, rng.randrange(3))
    return " ".join(words)


def make_near_duplicate_rows():
    """Return rows with exact and near duplicates, transitive chains and shared passages.

    The near duplicates fall on both sides of the similarity threshold.
    """
    rng = Random(5)
    base_text = generate_random_text(rng, 90)
    passage = generate_random_text(rng, 50)
    prefix_words = generate_random_text(rng, 200).split()
    texts = [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(90)]
    texts += [
        f"{generate_random_text(rng, rng.randrange(30))} {passage}" for _ in range(60)
    ]
    texts += [
        " ".join(prefix_words[:size])
        for size in (1, 4, 5, 7, 8, 13, 16, 20, 26, 64, 84, 111)
    ]
    texts += [
        "Few words",
        "few\n WORDS ",
        "few words too",
        "a a a a a",
        "a a a a a a a",
    ]
    for _ in range(12):
        texts.append(generate_random_text(rng, rng.randrange(30, 120)))
        texts += [apply_random_edits(rng, texts[-1], 1) for _ in range(2)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    return [*enumerate(texts), (None, base_text), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "similarity, block_weight",
    [
        (SimilarityConfig(), jaccard.BLOCK_WEIGHT),
        (SimilarityConfig(), 6_000),
        (SimilarityConfig(2, 90), 6_000),
    ],
)
def test_duplicate_groups_match_brute_force(spark, similarity, block_weight):
    rows = make_near_duplicate_rows()
    groups_df = jaccard.find_near_duplicate_groups(
        documents(spark, rows), similarity, block_weight
    )
    actual = groups_df.select("doc_id", "n_shingles", "component_id").collect()
    assert_rows_equal(actual, brute_force_duplicate_groups(rows, similarity))


@pytest.mark.parametrize("common_shingles", [0, jaccard.COMMON_SHINGLES])
def test_finds_all_similar_pairs_regardless_of_shingle_order(
    spark, monkeypatch, common_shingles
):
    monkeypatch.setattr(jaccard, "COMMON_SHINGLES", common_shingles)
    texts = sorted({text for _, text in make_near_duplicate_rows() if text})
    edges_df, members_df = jaccard.find_similar_texts(
        documents(spark, enumerate(texts)), block_weight=20_000
    )
    doc_id_by_hash = {row.text_hash: row.doc_id for row in members_df.collect()}
    actual = [
        (*sorted([doc_id_by_hash[a], doc_id_by_hash[b]]), *sizes)
        for a, b, *sizes in edges_df.collect()
    ]
    assert_rows_equal(actual, brute_force_similar_pairs(texts, SimilarityConfig()))


def test_bitmap_bounds_never_underestimate_overlap_and_prune_unrelated_texts():
    rng = Random(6)
    base_text = generate_random_text(rng, 300)
    texts = [
        base_text,
        *(apply_random_edits(rng, base_text, num_edits) for num_edits in range(40)),
        generate_random_text(rng, 300),
    ]
    shingle_sets = SimilarityConfig().sets(pa.array(texts))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bounds = tiles.overlap_upper_bounds(
        tiles.build_bitmap_signatures(shingle_sets),
        sizes,
        0,
        np.arange(len(shingle_sets)),
    )
    exact_overlaps = [tiles.overlap(shingle_sets[0], other) for other in shingle_sets]
    assert exact_overlaps == [
        len(get_shingles(base_text) & get_shingles(text)) for text in texts
    ]
    assert (bounds >= exact_overlaps).all() and not SimilarityConfig().suffices(
        bounds[-1], sizes[0] + sizes[-1]
    )


def test_near_duplicate_cluster_needs_one_intersection_per_duplicate(monkeypatch):
    rng = Random(7)
    calls = []
    original_overlap = tiles.overlap
    base_text = generate_random_text(rng, 200)
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(300)]
    monkeypatch.setattr(
        tiles, "overlap", lambda *args: calls.append(1) or original_overlap(*args)
    )
    common_fields = {"block": 0, "at_home": True, "is_hub": False}
    rows = [
        {"text": text, "node": n, "label": n} | common_fields
        for n, text in enumerate(texts)
    ]
    edges = tiles.compare_tile(
        pa.Table.from_pylist(rows), SimilarityConfig(), spanning=True
    )
    assert len(edges) == len(calls) == 299


@pytest.mark.parametrize("filter_bits", [3, 24])
def test_drop_near_duplicates_keeps_one_row_per_group(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(bloom, "KEY_FILTER_SLOT_BITS", filter_bits)
    text = generate_random_text(Random(1), 80)
    other_text = generate_random_text(Random(2), 80)
    expected_rows = [
        (3, f"{text} more"),
        (8, other_text),
        (10, None),
        (11, ""),
        (12, ""),
    ]
    duplicate_rows = [
        (5, text),
        (None, text),
        (4, f"{text} more"),
        (8, other_text),
        (8, text.upper()),
    ]
    expected_rows += [(n, generate_random_text(Random(n), 20)) for n in range(100, 220)]
    duplicate_rows += [
        (n + 200, generate_random_text(Random(n), 20)) for n in range(100, 160)
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows)
    )
    assert_rows_equal(
        deduplicated_df.collect(), documents(spark, expected_rows).collect()
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_near_duplicate_groups(documents(spark, [])).collect() == []
