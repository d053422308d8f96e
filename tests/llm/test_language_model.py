"""Test the GRU language model's gradients, probabilities and training."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from stakescope.llm import gru, queries
from stakescope.llm.arrays import lengths_to_offsets
from stakescope.llm.gru import END, Architecture, Network
from stakescope.llm.language_model import train_language_model
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_random_text,
    split_on_whitespace,
    read_table_rows,
)

SMALL_ARCHITECTURE = Architecture(hidden=5, classes=3, class_size=4, window=6, lanes=8)


def make_random_network() -> Network:
    return Network(
        SMALL_ARCHITECTURE,
        np.random.default_rng(1).normal(
            0, 0.7, len(Network(SMALL_ARCHITECTURE).weights)
        ),
    )


def reference_log_probability(network: Network, document) -> float:
    """Compute a document's log probability directly from the standard GRU equations."""
    state = np.zeros(SMALL_ARCHITECTURE.hidden)
    prev_symbol = END
    log_prob = 0.0
    for symbol in document:
        input_proj = network.from_input[:, prev_symbol]
        hidden_proj = state @ network.from_state
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, SMALL_ARCHITECTURE.class_size)
        for layer, target in (
            (network.to_class, class_id),
            (network.to_member[class_id], member_id),
        ):
            exp_logits = np.exp(layer @ np.append(state, 1))
            log_prob += math.log(exp_logits[target] / exp_logits.sum())
        prev_symbol = symbol
    return log_prob


def tokenize_with_eos(text):
    return [*split_on_whitespace(ascii_lower(text)), None]


def reference_unigram_scores(rows, training_rows):
    counts = Counter(
        token for _, text in training_rows for token in tokenize_with_eos(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize_with_eos(text)]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = make_random_network()
    window = rng.normal(size=(3, SMALL_ARCHITECTURE.hidden)), *rng.integers(
        0, SMALL_ARCHITECTURE.symbols, (2, 7, 3)
    )
    assert END in window[1]
    gradient = network.backpropagate(*window)[1].weights
    for index, perturbation in enumerate(1e-6 * np.eye(len(gradient))):
        network_plus, network_minus = (
            Network(SMALL_ARCHITECTURE, network.weights + delta)
            for delta in (perturbation, -perturbation)
        )
        numerical_gradient = (
            network_plus.backpropagate(*window)[0]
            - network_minus.backpropagate(*window)[0]
        ) / 2e-6
        assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("scored_at_once", [1, 50, 10_000])
def test_hidden_state_resets_only_at_document_boundaries(monkeypatch, scored_at_once):
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", scored_at_once)
    rng = np.random.default_rng(3)
    network = make_random_network()
    sequences = [
        [*rng.integers(1, SMALL_ARCHITECTURE.symbols, size), END]
        for size in (3, 0, 200, 17, 17)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_probability(network, sequence) for sequence in sequences]
    )


def test_training_learns_dependency_on_earlier_symbol():
    def make_sequence(first_symbol):
        return [first_symbol, 3, 3, first_symbol + 3, END]

    stream = np.concatenate(
        [
            make_sequence(symbol)
            for symbol in np.random.default_rng(4).integers(1, 3, 6_000)
        ]
    )
    network = Network.from_frequencies(
        SMALL_ARCHITECTURE,
        np.bincount(stream, minlength=SMALL_ARCHITECTURE.symbols) + 0.1,
    )
    assert network.train([stream], rate=0.05) == len(stream)
    assert reference_log_probability(network, make_sequence(1)) > math.log(0.35)
    assert reference_log_probability(network, [1, 3, 3, 5, END]) < math.log(0.03)


@pytest.mark.parametrize("broadcast_counts", [0, 20, 1_000_000])
def test_edge_case_base_scores_match_reference_for_any_broadcast_limit(
    spark, broadcast_counts
):
    training_rows = make_edge_case_rows() + [
        (n, f"The the {generate_random_text(Random(n % 7), n)}") for n in range(30)
    ]
    rows = [*training_rows, (-1, "THE unseen-word")]
    model = train_language_model(
        documents(spark, training_rows), phases=1, broadcast_counts=broadcast_counts
    )
    scored_rows = model.score(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:4] for row in scored_rows], reference_unigram_scores(rows, training_rows)
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_word_probabilities_sum_to_their_symbol_probability(spark):
    words = generate_random_text(Random(8), 2_000).split()
    model = train_language_model(
        documents(spark, [(1, " ".join(words + words[:300]))]), phases=0
    )
    counts = model.vocabulary.value.symbol_counts
    # With the hidden-to-output weights zeroed, the network predicts the symbol frequencies.
    model.network.to_class[:, :-1] = model.network.to_member[..., :-1] = 0
    log_normalizer = math.log10(
        counts.sum() / (model.tokens + 0.1 * (model.distinct + 1))
    )
    for row in model.score(
        documents(spark, enumerate([*words[::9], "unseen-word"]))
    ).collect():
        assert row.score == pytest.approx(
            row.base_score - row.n_tokens * log_normalizer, abs=1e-4
        )


def test_handles_empty_training_or_scoring_data(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and row.score < 0


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    scored_rows = queries.document_likelihoods(spark, sample_dir).collect()

    base_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert_same_rows(base_scores, reference_unigram_scores(rows, training_rows))
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokenize_with_eos(text)) for _, text in training_rows)
    }
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert len(held_out_rows) == len(rows) - len(training_rows)
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )
