"""Removing the lines that many different sites repeat: notices, licences and other boilerplate.

Each line hash gets a HyperLogLog sketch of its sites. Sketches merge inside the aggregation, so a
line on every page costs one small sketch per task. Only the lines whose estimate is too close to
the threshold to trust have their sites counted exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stakescope.llm.arrays import to_list_array, lengths_to_offsets, segment_positions
from stakescope.llm.bloom import KeyFilter
from stakescope.llm.frames import (
    DOCUMENT_KEY,
    most_frequent_filter,
    bind_once,
    document_id,
    to_keyed_rows,
    text_hash,
)
from stakescope.operators.joins import join_null_safe
from stakescope.scratch import materialize_to_parquet

WHITESPACE = " \t\x0b\x0c\r"

# An estimate within this many standard errors of the threshold is checked exactly.
SKETCH_MARGIN_STD_ERRORS = 6

# The most line hashes, of 8 bytes each, that are broadcast.
MAX_BROADCAST_LINES = 4_000_000


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE))


def line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """One row per line that is not blank: its document, ``site``, ``line_no`` and ``line_hash``."""
    return (
        docs.select(
            document_id(), text_hash(), col(site).cast("string").alias("site"), "text"
        )
        .select(
            *DOCUMENT_KEY,
            "site",
            posexplode(_split_lines(col("text"))).alias("line_no", "line"),
        )
        .withColumn("line", _trim_line(col("line")))
        .filter(col("line") != "")
        .select(*DOCUMENT_KEY, "site", "line_no", xxhash64("line").alias("line_hash"))
    )


def find_widespread_lines(
    occurrences: DataFrame, least_sites: int, precision: int = 12
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and ``is_exact`` of lines on ``least_sites`` sites or more.

    A sketch has ``2 ** precision`` registers. ``occurrences`` is read twice.
    """
    doubt = math.ceil(
        least_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision)
    )
    sightings = occurrences.filter(col("site") != "").select("line_hash", "site")
    estimates = materialize_to_parquet(
        sightings.groupBy("line_hash")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("n_sites"))
        .filter(col("n_sites") >= least_sites - doubt)
    )
    certain = col("n_sites") > least_sites + doubt
    # The null-safe key keeps this join apart from the grouping, so that a hot line can be split.
    counted = (
        join_null_safe(
            sightings, estimates.filter(~certain), ["line_hash"], "left_semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(col("n_sites") >= least_sites)
    )
    estimated = estimates.filter(certain).withColumn("is_exact", lit(False))
    return estimated.unionByName(counted.withColumn("is_exact", lit(True)))


def _with_removed_line_numbers(
    rows: DataFrame, occurrences: DataFrame, widespread: DataFrame, broadcast_lines: int
) -> DataFrame:
    """Add to ``keyed_rows`` the numbers of the lines to be ``removed``.

    The most widespread lines are broadcast, and found where a document is read. For all others a
    Bloom filter is, and only the documents that may have one of those are shuffled and joined.
    """
    ranked = widespread.selectExpr("line_hash", "n_sites AS count")
    is_broadcast = most_frequent_filter(ranked, broadcast_lines)
    others = ranked.filter(~is_broadcast).select("line_hash")
    listed = np.sort(ranked.filter(is_broadcast).toArrow()["line_hash"].to_numpy())
    shared = rows.sparkSession.sparkContext.broadcast((listed, KeyFilter.of(others)))

    @arrow_udf("removed array<int>, is_settled boolean")
    def look_up(line_hashes: pa.Array) -> pa.Array:
        known, unlisted = shared.value
        hashes = line_hashes.flatten().to_numpy()
        offsets = lengths_to_offsets(
            line_hashes.value_lengths().fill_null(0).to_numpy()
        )
        found = np.flatnonzero(
            known.searchsorted(hashes) < known.searchsorted(hashes, "right")
        )
        doubts = np.flatnonzero(unlisted.may_hold(hashes))
        verdicts = {
            "removed": to_list_array(
                found.searchsorted(offsets),
                segment_positions(offsets)[found].astype(np.int32),
            ),
            "is_settled": np.diff(doubts.searchsorted(offsets)) == 0,
        }
        return pa.record_batch(verdicts).to_struct_array()

    hashes = transform(
        _split_lines(col("row.text")), lambda line: xxhash64(_trim_line(line))
    )
    # Marked so, the lookup is not repeated inside the filters that follow.
    looked_up = rows.withColumn("found", look_up.asNondeterministic()(hashes))
    looked_up = looked_up.select(*rows.columns, "found.*")
    further = materialize_to_parquet(
        occurrences.join(others, "line_hash", "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("line_no").alias("further"))
    )
    joined = join_null_safe(
        looked_up.filter("NOT is_settled"), further, DOCUMENT_KEY, "left"
    )
    joined = joined.selectExpr(
        "row", "concat(removed, coalesce(further, array())) AS removed"
    )
    return looked_up.filter("is_settled").select("row", "removed").union(joined)


def remove_widespread_lines(
    docs: DataFrame,
    least_sites: int = 5,
    site: str = "source",
    precision: int = 12,
    broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove from every ``text`` the lines that occur on at least ``least_sites`` distinct sites.

    Lines end at ``\\n`` and are compared, without the blanks around them, by 64-bit hashes. Blank
    lines stay, and so does a line that one site alone repeats, however often. A null or empty
    site counts as no site, but its documents are cleaned like the others.

    Every row is returned with all its columns, repeated rows and null ids included, and gains
    ``n_lines`` and ``n_removed``, which replace columns of those names. A null text stays null and
    has no lines, a text that loses every line becomes empty, and no text is too long.
    """
    occurrences = materialize_to_parquet(line_occurrences(docs, site))
    widespread = materialize_to_parquet(
        find_widespread_lines(occurrences, least_sites, precision)
    )

    def rest(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(kept, lambda line_no: lines[line_no]), "\n")

    text = col("row.text")
    cleaned = when(size("removed") == 0, text).otherwise(
        bind_once(_split_lines(text), rest)
    )
    rows = to_keyed_rows(docs.drop("n_lines", "n_removed"))
    return (
        _with_removed_line_numbers(rows, occurrences, widespread, broadcast_lines)
        .select(
            col("row").withField("text", cleaned).alias("row"),
            zeroifnull(array_size(_split_lines(text))).cast("long").alias("n_lines"),
            size("removed").cast("long").alias("n_removed"),
        )
        .select("row.*", "n_lines", "n_removed")
    )
