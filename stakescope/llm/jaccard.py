"""Exact Jaccard similarity self-join on word shingles, computed in size-banded tiles.

1. Prefix filtering: shingles are ordered globally, rare before common. Two similar sets must then
   share a shingle in roughly their first quarter, the *prefix*, so only prefixes are shuffled.
2. Length filtering: set sizes are bucketed into geometric bands wide enough that similar pairs lie
   in the same or adjacent bands. Each text has a home band and may be replicated to the next.
3. Texts in a band that share a prefix shingle are assigned a representative, the *hub*. Texts with
   the same hub form a *cell*, so a pair is compared at most a few times, however many shingles it
   shares.
4. A cell is split into blocks of bounded weight, and a *tile* is one block or a pair of blocks.
   Within a tile, bitmap signatures bound each overlap before sorted arrays are intersected (see
   ``tiles``).

Identical texts are treated as one node throughout. Texts and shingles are keyed by 64-bit hashes.

Each input row is evaluated on its own text, even if its id is null or duplicated. A null text, or
one without words, has no shingles and matches nothing. Long texts are not truncated, other columns
are ignored, and empty input gives an empty result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    ln,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stakescope.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    slices,
    preaggregate_counts,
)
from stakescope.llm.bloom import KeyFilter, split_by_keys
from stakescope.llm.frames import (
    count_keys,
    document_id,
    map_batches,
    collect_most_frequent,
    releasing_shuffles,
    text_hash,
    text_or_empty,
)
from stakescope.llm.tiles import LINKS, SimilarityConfig, compare_tile
from stakescope.operators.components import connected_components, relabel
from stakescope.operators.joins import join_null_safe, lookup
from stakescope.scratch import materialize_to_parquet

# Maximum number of common shingles (8 bytes each) to broadcast. These are ordered last.
COMMON_SHINGLES = 1_000_000

# Fixed weight added to each text's shingle count, so a block is bounded in rows as well as bytes.
TEXT_WEIGHT = 1_000
BLOCK_WEIGHT = 1_000_000

CELL = ("hub", "band")


def _mark_first_seen(nodes: pa.Array, seen: set[int]) -> np.ndarray:
    """Return a mask of the first occurrence of each node not in ``seen``, and update ``seen``."""
    is_first = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes.to_pylist()):
        is_first[i] = node not in seen
        seen.add(node)
    return is_first


def _iter_distinct_shingle_sets(batches: Batches, similarity: SimilarityConfig):
    """Yield each slice with its set sizes and shingle sets. Duplicate texts get an empty set."""
    seen = set()
    for batch in slices(batches):
        sets, is_first = similarity.sets(batch["text"]), _mark_first_seen(
            batch["node"], seen
        )
        sizes = np.array([len(shingles) for shingles in sets])
        yield batch, sizes, [
            shingles if is_new else shingles[:0]
            for shingles, is_new in zip(sets, is_first)
        ]


def _common_shingles(texts: DataFrame, similarity: SimilarityConfig) -> pd.Index:
    """Return the shingles repeated most often within tasks, by ascending count.

    The order only affects performance; the join is exact for any order.
    """

    def count_shingles(batches: Batches) -> Batches:
        shingles = (
            np.concatenate(sets)
            for _, _, sets in _iter_distinct_shingle_sets(batches, similarity)
        )
        return preaggregate_counts(shingles, least=2)

    common = collect_most_frequent(count_keys(texts, count_shingles), COMMON_SHINGLES)
    sorted_common = common.sort_by([("count", "ascending"), ("key", "ascending")])
    return pd.Index(sorted_common["key"].to_numpy())


def _low_hash_threshold(percent: int) -> int:
    """Return the hash value below which an average-length prefix falls."""
    return (100 - percent) * 2**64 // 100 - 2**63


def _build_prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``node``, ``size`` and prefix (``rare``, then ``common``).

    The prefix is extended to include all ``n_low`` rare shingles below the low-hash threshold, so
    if such a shingle is in no other prefix, it is in no other text.
    """
    common_bc = texts.sparkSession.sparkContext.broadcast(
        _common_shingles(texts, similarity)
    )
    hash_threshold = _low_hash_threshold(similarity.percent)

    def extract_prefixes(batches: Batches) -> Batches:
        shingles_by_rank = common_bc.value.to_numpy()
        for batch, sizes, sets in _iter_distinct_shingle_sets(batches, similarity):
            ranks = common_bc.value.get_indexer(np.concatenate(sets))
            ranks = np.split(
                ranks, lengths_to_offsets([len(arr) for arr in sets])[1:-1]
            )
            prefix_lengths = sizes * (100 - similarity.percent) // 100 + 1
            n_low, rare, common = [], [], []
            for shingles, rank, length in zip(sets, ranks, prefix_lengths):
                unranked = shingles[rank < 0]
                n_low.append(unranked.searchsorted(hash_threshold))
                rare.append(unranked[: max(length, n_low[-1])])
                common.append(
                    shingles_by_rank[
                        np.sort(rank[rank >= 0])[: max(length - len(unranked), 0)]
                    ]
                )
            n_rare = [len(arr) for arr in rare]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "node": batch["node"],
                    "size": sizes,
                    "n_low": n_low,
                    "n_rare": n_rare,
                    "rare": to_list_array(
                        lengths_to_offsets(n_rare), np.concatenate(rare)
                    ),
                    "common": to_list_array(
                        lengths_to_offsets([len(arr) for arr in common]),
                        np.concatenate(common),
                    ),
                }
            )

    base_schema = "doc_id long, node long, size long, n_low long, n_rare long"
    return map_batches(
        texts, extract_prefixes, f"{base_schema}, rare array<long>, common array<long>"
    )


def _filter_shared_prefixes(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return each text's possibly shared prefix shingles, and its known unique count as ``own``.

    Rare shingles cannot be hot keys: any that repeats within tasks more often than a millionth of
    all shingles is classed as common, and common shingles are assumed shared without grouping.
    """
    shingle_window = Window.partitionBy("shingle")
    shared_rare = (
        prefixes.select("node", explode("rare").alias("shingle"))
        .withColumn(
            "is_shared",
            F.min("node").over(shingle_window) != F.max("node").over(shingle_window),
        )
        .where("is_shared")
        .groupBy("node")
        .agg(sort_array(collect_set("shingle")).alias("rare"))
    )
    hash_threshold = lit(_low_hash_threshold(percent))
    return (
        prefixes.where("n_rare + size(common) > 0")
        .select("node", "size", "n_low", "n_rare", "common")
        .dropDuplicates(["node"])
        .join(shared_rare, "node", "left")
        .withColumn("rare", coalesce("rare", array()))
        .withColumn(
            "own",
            col("n_low")
            - size(F.filter("rare", lambda shingle: shingle < hash_threshold)),
        )
        .where(
            f"size(rare) + size(common) > 0 AND 100 * (size - own) >= {percent} * size"
        )
    )


def _assign_cells(shared_prefixes: DataFrame, percent: int) -> DataFrame:
    """Assign texts to cells, returning ``hub``, ``band``, ``node``, ``weight`` and ``at_home``.

    Applies positional filtering: a text's unique shingles cannot be part of an overlap, nor can
    those before the first shingle a pair shares. The remainder gives ``reach``, the maximum size
    of a matching text. The smaller text of a pair needs a ``reach`` of at least its own size,
    which prunes texts that only share a passage.
    """

    def size_band(size_col: str) -> Column:
        # The margin prevents rounding from placing a similar pair two bands apart.
        return floor(ln(size_col) / math.log(1.001 * 100 / percent))

    home_band = size_band("size")
    bands = when(
        size_band("reach") > home_band, array(home_band, home_band + 1)
    ).otherwise(array(home_band))
    n_excluded_sql = "if(place < n_shared, own + place, n_rare + place - n_shared)"
    postings = (
        shared_prefixes.withColumn("n_shared", size("rare"))
        .select("*", posexplode(concat("rare", "common")).alias("place", "shingle"))
        .withColumn(
            "reach",
            expr(f"(size - {n_excluded_sql}) * {100 + percent} div {percent} - size"),
        )
        .where(f"100 * reach >= {percent} * size")
        .select("shingle", "node", "size", "own", "reach", explode(bands).alias("band"))
    )
    # The text with the lowest fraction of unique shingles is the most likely to match all others.
    hub_node = F.min(struct(col("own") / col("size"), "node"))["node"]
    buckets = (
        postings.where("reach >= size")
        .groupBy("shingle", "band")
        .agg(
            hub_node.alias("hub"),
            F.min("size").alias("least"),
            F.max("reach").alias("most"),
        )
    )
    return (
        join_null_safe(postings, buckets, ["shingle", "band"])
        .where("reach >= least AND size BETWEEN least AND most")
        .withColumns(
            {"weight": col("size") + TEXT_WEIGHT, "at_home": col("band") == home_band}
        )
        .select(*CELL, "node", "weight", "at_home")
        .distinct()
    )


def _fetch_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Fetch each member's text once. A fixed-size Bloom filter drops most others pre-shuffle."""
    nodes = members.select("node").distinct()
    node_filter_bc = texts.sparkSession.sparkContext.broadcast(KeyFilter.of(nodes))

    def prefilter(batches: Batches) -> Batches:
        seen = set()
        for batch in batches:
            batch = batch.filter(
                node_filter_bc.value.may_hold(batch["node"].to_numpy())
            )
            yield batch.filter(_mark_first_seen(batch["node"], seen))

    prefiltered = map_batches(
        texts.select("node", "text"), prefilter, "node long, text string"
    )
    return prefiltered.join(nodes, "node").dropDuplicates(["node"])


@dataclass(frozen=True)
class _Candidates:
    """The materialized candidate tables from which tiles are built."""

    similarity: SimilarityConfig
    block_weight: int
    documents: DataFrame
    members: DataFrame
    texts: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: SimilarityConfig, block_weight: int
    ) -> "_Candidates":
        texts = docs.select(document_id(), text_hash().alias("node"), text_or_empty())
        prefixes = materialize_to_parquet(_build_prefixes(texts, similarity))
        shared_prefixes = materialize_to_parquet(
            _filter_shared_prefixes(prefixes, similarity.percent)
        )
        assignments = materialize_to_parquet(
            _assign_cells(shared_prefixes, similarity.percent)
        )
        cells = (
            assignments.groupBy(*CELL)
            .agg(
                ceil(F.sum("weight") / block_weight).alias("blocks"),
                ((count("*") > 1) & bool_or("at_home")).alias("has_pair"),
            )
            .where("has_pair")
        )
        members = materialize_to_parquet(
            join_null_safe(assignments, cells.drop("has_pair"), CELL)
        )
        member_texts = materialize_to_parquet(_fetch_member_texts(texts, members))
        documents = prefixes.select("doc_id", "node", "size")
        labelled = members.withColumn("label", col("node"))
        return cls(similarity, block_weight, documents, labelled, member_texts)

    def within_blocks(self) -> DataFrame:
        """Build one tile per block, replicating the hub to each.

        This takes linear work and resolves most of each cell.
        """
        own_block = array(pmod("node", "blocks"))
        all_blocks = sequence(lit(0), col("blocks") - 1)
        block = explode(
            when(col("node") == col("hub"), all_blocks).otherwise(own_block)
        )
        return self.members.withColumn("block", block).withColumn(
            "facing", col("block")
        )

    def across_blocks(self, members: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in a cell, except pairs within its highest-weight label.

        That label's members go in the last blocks, which are paired only with the other blocks.
        """
        cells = (
            members.groupBy(*CELL, "label")
            .agg(F.sum("weight").alias("weight"))
            .groupBy(*CELL)
            .agg(
                F.max(struct("weight", "label")).alias("core"),
                F.sum("weight").alias("total"),
            )
            .where("total > core.weight")
            .select(
                *CELL,
                col("core.label").alias("core_label"),
                ceil(col("core.weight") / self.block_weight).alias("core_blocks"),
                ceil(expr("total - core.weight") / self.block_weight).alias(
                    "rest_blocks"
                ),
            )
        )
        return join_null_safe(members, cells, CELL).selectExpr(
            *members.columns,
            "if(label = core_label, rest_blocks + pmod(node, core_blocks), pmod(node, rest_blocks))"
            " AS block",
            "explode(sequence(0, rest_blocks + if(label = core_label, 0, core_blocks) - 1))"
            " AS facing",
        )

    def links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        similarity = self.similarity
        block_pair = sort_array(array("block", "facing")).alias("corner")
        is_hub = (col("node") == col("hub")).alias("is_hub")
        return (
            tiles.select(*CELL, block_pair, "block", "node", "label", "at_home", is_hub)
            .join(self.texts, "node")
            .groupBy(*CELL, "corner")
            .applyInArrow(lambda tile: compare_tile(tile, similarity, spanning), LINKS)
        )


def find_similar_texts(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the mapping from documents to texts.

    Pairs have the text hashes ``a`` < ``b``, ``n_shared`` and ``n_union``. Documents have
    ``doc_id``, ``text_hash`` and ``n_shingles``. The number of pairs can be quadratic in the size
    of a near-duplicate group; ``find_near_duplicate_groups`` does not need them all.
    """
    with releasing_shuffles(docs.sparkSession):
        candidates = _Candidates.of(docs, similarity, block_weight)
    links = candidates.links(
        candidates.across_blocks(candidates.members), spanning=False
    ).distinct()
    return links, candidates.documents.toDF("doc_id", "text_hash", "n_shingles")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``leads``.

    ``component_id`` is the smallest id in the row's connected component, null only if all its ids
    are null, and ``leads`` is true if the row has the same text as that document. Pairs already
    known to be connected are skipped, so even a huge near-duplicate group takes linear work.
    """
    with releasing_shuffles(docs.sparkSession):
        candidates = _Candidates.of(docs, similarity, block_weight)

        def find_components(tiles: DataFrame) -> DataFrame:
            return connected_components(
                candidates.links(tiles, spanning=True).select("a", "b")
            )

        first_pass = find_components(candidates.within_blocks())
        multi_block_members = relabel(
            candidates.members.where("blocks > 1"), "label", first_pass
        )
        second_pass = find_components(
            candidates.across_blocks(materialize_to_parquet(multi_block_members))
        )
        labelled = candidates.documents.withColumn("label", col("node"))
        labelled = materialize_to_parquet(
            relabel(relabel(labelled, "label", first_pass), "label", second_pass)
        )

    leader = F.min(struct(isnull("doc_id"), "doc_id", "node")).alias("leader")
    leaders = labelled.where("size > 0").groupBy("label").agg(leader)
    return lookup(labelled, leaders, "label").selectExpr(
        "doc_id",
        "node AS text_hash",
        "size AS n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(leader.node = node, true) AS leads",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged.

    Rows without words are not grouped, and are only deduplicated on id and text.
    A group leader with no exact duplicate usually avoids the shuffle.
    """
    duplicate_hashes = materialize_to_parquet(
        find_near_duplicate_groups(docs, similarity)
        .groupBy("text_hash", "leads")
        .count()
        .where("count > 1 OR NOT leads")
    )
    possible_duplicates, unique_docs = split_by_keys(
        docs, text_hash(), duplicate_hashes.select("text_hash")
    )
    has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]")
    dedup_key = when(has_words, text_hash()).otherwise(
        xxhash64(document_id(), text_hash())
    )
    return unique_docs.union(
        possible_duplicates.select(
            struct("*").alias("row"), document_id(), dedup_key.alias("text_hash")
        )
        .groupBy("text_hash")
        .agg(min_by("row", struct(isnull("doc_id"), "doc_id")).alias("row"))
        .join(duplicate_hashes.where("NOT leads"), "text_hash", "left_anti")
        .select("row.*")
    )
