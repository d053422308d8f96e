"""Score documents by their likelihood under a recurrent language model.

The most frequent words each have a dedicated symbol. Every other word maps to the symbol of its
group, determined by its first two bytes, and gets a share of that symbol's probability in
proportion to its count in the full training corpus. This keeps the network small while still
giving every word its own probability.

Training is data-parallel. In each phase, all tasks start from the same weights and train on their
own partition, and Spark averages the resulting weights. Each training document is used once.

Texts are split on ASCII whitespace with A to Z lower-cased, and one end token is appended per
document. Tokens are keyed by their group and a 56-bit hash. A null text is treated as empty, so it
has only the end token. Duplicate rows are trained on and scored once per occurrence, null ids pass
through, long texts are not truncated, and other columns are ignored. With no training rows, every
token is unknown.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from stakescope.llm.arrays import (
    MEGABYTE,
    NOT_WHITE_SPACE,
    ODD_MULTIPLIER,
    Batches,
    batch_by_weight,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    slices,
    preaggregate_counts,
)
from stakescope.llm.frames import (
    count_keys,
    document_id,
    map_batches,
    collect_most_frequent,
    text_or_empty,
)
from stakescope.llm.gru import END, Architecture, Network
from stakescope.scratch import materialize_to_parquet

# Additive smoothing: the pseudocount added to each token, and shared by all unseen words.
SMOOTHING = 0.1

# The low byte of a token's key is its group. Group 0 is reserved for the end token.
GROUPS = 256

# Maximum number of token counts (20 bytes each) to broadcast. The rest are looked up with a join.
MAX_BROADCAST_COUNTS = 1_000_000

SCORING_BATCH_SIZE = 4_000_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts, returning the token keys and each text's offset into them."""
    words = hash_words(texts, NOT_WHITE_SPACE)
    groups = 1 + (
        ((words.openings & 0xFFFF) * ODD_MULTIPLIER >> 32) * (GROUPS - 1) >> 32
    )
    keys = np.insert(
        (words.hashes << 8 | groups).view(np.int64), words.offsets[1:], END
    )
    return keys, words.offsets + np.arange(len(words.offsets))


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent tokens by descending count; the first ``own`` of them have dedicated symbols."""

    keys: pd.Index
    log_counts: np.ndarray
    own: int
    symbol_counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank, or -1 if it is not frequent, and its symbol."""
        ranks = self.keys.get_indexer(keys)
        is_dedicated = (ranks >= 0) & (ranks < self.own) & (keys != END)
        symbols = np.where(is_dedicated, GROUPS + ranks, keys & (GROUPS - 1))
        return ranks, symbols.astype(np.min_scalar_type(len(self.symbol_counts)))


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its corpus's per-token ``counts``, total and distinct token counts."""

    network: Network
    vocabulary: Broadcast
    counts: DataFrame
    tokens: int
    distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the model's log10 probability of the full text, and ``base_score`` is the same
        under a smoothed unigram baseline. Known tokens are those seen in training.
        """
        partial_scores = self._score_frequent(docs).withColumn(
            "row_id", monotonically_increasing_id()
        )
        scored = materialize_to_parquet(partial_scores)
        rare_stats = (
            scored.select("row_id", explode("rare").alias("key"))
            .join(self.counts, "key", "left")
            .groupBy("row_id")
            .agg(
                count("count").alias("rare_known"),
                F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("rare_logs"),
            )
        )
        log_normalizer = math.log10(self.tokens + SMOOTHING * (self.distinct + 1))
        rare_logs = zeroifnull("rare_logs")
        return scored.join(rare_stats, "row_id", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_frequent") + zeroifnull("rare_known")).alias("n_known"),
            (col("count_logs") + rare_logs - col("n_tokens") * log_normalizer).alias(
                "base_score"
            ),
            (col("model_logs") + rare_logs).alias("score"),
        )

    def _score_frequent(self, docs: DataFrame) -> DataFrame:
        """Compute partial sums for both scores, excluding the log counts of ``rare`` tokens."""
        network = self.network
        vocabulary_bc = self.vocabulary

        def compute_count_terms(
            batch: pa.RecordBatch,
        ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
            keys, offsets = _tokens(batch["text"])
            ranks, symbols = vocabulary_bc.value.look_up(keys)
            rare_indices = np.flatnonzero(ranks < 0)
            log_counts = vocabulary_bc.value.log_counts[ranks]
            rare_offsets = np.searchsorted(rare_indices, offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_frequent": np.diff(offsets - rare_offsets),
                "rare": to_list_array(rare_offsets, keys[rare_indices]),
                "count_logs": np.add.reduceat(log_counts, offsets[:-1]),
            }
            emission_log_probs = (
                log_counts - np.log10(vocabulary_bc.value.symbol_counts)[symbols]
            )
            return (
                pa.record_batch(columns),
                symbols,
                np.add.reduceat(emission_log_probs, offsets[:-1]),
            )

        def score_batches(batches: Batches) -> Batches:
            # Symbols are compact, so large batches can amortize the longest document's time steps.
            parts = map(compute_count_terms, slices(batches))
            for group in batch_by_weight(
                parts, lambda part: len(part[1]), SCORING_BATCH_SIZE
            ):
                count_batches, symbols, emission_log_probs = zip(*group)
                rows = pa.concat_batches(count_batches)
                offsets = lengths_to_offsets(rows["n_tokens"].to_numpy())
                log_probs = network.log_likelihoods(
                    np.concatenate(symbols), offsets
                ) / math.log(10)
                log_probs += np.concatenate(emission_log_probs)
                yield rows.append_column("model_logs", pa.array(log_probs))

        schema = (
            "doc_id long, n_tokens long, n_frequent long, rare array<long>,"
            " count_logs double, model_logs double"
        )
        return map_batches(
            docs.select(document_id(), text_or_empty()), score_batches, schema
        )


def _train_phase(
    texts: DataFrame, initial: Network, vocabulary_bc: Broadcast, learning_rate: float
) -> Network:
    """Train a copy of ``initial`` per partition and average the copies, weighted by token count."""

    def train_partition(batches: Batches) -> Batches:
        network = Network(initial.architecture, initial.weights.copy())
        key_batches = (
            _tokens(batch["text"])[0] for batch in slices(batches, 2 * MEGABYTE)
        )
        n_tokens = network.train(
            (vocabulary_bc.value.look_up(keys)[1] for keys in key_batches),
            learning_rate,
        )
        if n_tokens:
            yield pa.record_batch({"seen": [n_tokens], "weights": [network.weights]})

    averaged = (
        map_batches(texts, train_partition, "seen long, weights array<float>")
        .select("seen", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(expr("sum(seen * double(weight)) / sum(seen) AS weight"))
        .toArrow()
    )
    weights = initial.weights.copy()
    weights[averaged["place"].to_numpy()] = averaged["weight"].to_numpy()
    return Network(initial.architecture, weights)


def train_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    phases: int = 3,
    learning_rate: float = 0.03,
    broadcast_counts: int = MAX_BROADCAST_COUNTS,
) -> LanguageModel:
    """Count the tokens in every ``text``, then train on a different shard in each phase."""
    if architecture.symbols < GROUPS:
        raise ValueError(f"The network needs at least {GROUPS} symbols")
    texts = docs.select(text_or_empty())
    counts = count_keys(
        texts,
        lambda batches: preaggregate_counts(
            _tokens(batch["text"])[0] for batch in slices(batches)
        ),
    )
    group_stats = (
        counts.groupBy(pmod("key", GROUPS)).agg(F.sum("count"), count("*")).collect()
    )
    frequent = collect_most_frequent(counts, broadcast_counts)
    frequent = frequent.sort_by([("count", "descending"), ("key", "ascending")])
    keys = frequent["key"].to_numpy()
    smoothed_counts = frequent["count"].to_numpy() + SMOOTHING

    # A group's symbol covers its unseen words and its words without a dedicated symbol.
    symbol_counts = np.full(architecture.symbols, SMOOTHING)
    for group, n_tokens, n_distinct in group_stats:
        symbol_counts[group] += n_tokens + SMOOTHING * (n_distinct - (group == END))
    dedicated_ranks = np.flatnonzero(keys[: architecture.symbols - GROUPS] != END)
    symbol_counts[GROUPS + dedicated_ranks] = smoothed_counts[dedicated_ranks]
    np.subtract.at(
        symbol_counts,
        keys[dedicated_ranks] & (GROUPS - 1),
        smoothed_counts[dedicated_ranks],
    )
    # Append a sentinel so that rare tokens (rank -1) get a log count of zero.
    log_counts = np.append(np.log10(smoothed_counts), 0)
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        _Vocabulary(
            pd.Index(keys), log_counts, architecture.symbols - GROUPS, symbol_counts
        )
    )

    network = Network.from_frequencies(architecture, symbol_counts)
    for phase in range(phases):
        shard = texts.where(pmod(xxhash64("text"), phases) == phase)
        network = _train_phase(
            shard, network, vocabulary_bc, learning_rate / (phase + 1)
        )
    n_tokens, n_distinct = (
        sum(row[column] for row in group_stats) for column in (1, 2)
    )
    return LanguageModel(network, vocabulary_bc, counts, n_tokens, n_distinct)
