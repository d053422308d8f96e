"""Parse and validate raw API responses.

Each ``parse_`` function keeps the input columns and adds two: ``entries``, the typed elements of
the body's arrays, and ``reason``, which is null for a valid response and otherwise the first of
these validation errors that applies:

* ``empty``: the body is null or only whitespace;
* ``not_json``: the body is not a single complete JSON object;
* ``missing_list``: a required array is missing or is not an array;
* ``bad_entry``: an element has a required field that is missing or of the wrong type.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    exists,
    get,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from stakescope.functions.json_values import (
    json_boolean,
    json_integer,
    json_list_text,
    json_number,
    json_text,
    with_parsed_document,
)

FieldParsers = Mapping[str, Callable[[Column], Column]]

# Vote account field parsers, keyed by the RPC node's field names, and the required field.
VOTE_ACCOUNT_FIELDS: FieldParsers = {
    "votePubkey": json_text,
    "nodePubkey": json_text,
    "activatedStake": json_integer,
    "commission": json_integer,
    "lastVote": json_integer,
    "rootSlot": json_integer,
    "epochVoteAccount": json_boolean,
    "epochCredits": json_list_text,
}
VOTE_ACCOUNT_REQUIRED_FIELDS = ("activatedStake",)

# Validator field parsers, keyed by the MEV provider's field names, and the required fields.
MEV_FIELDS: FieldParsers = {
    "vote_account": json_text,
    "identity_account": json_text,
    "mev_rewards": json_integer,
    "mev_commission_bps": json_integer,
    "priority_fee_rewards": json_integer,
    "running_jito": json_boolean,
    "running_bam": json_boolean,
    "active_stake": json_integer,
}
MEV_REQUIRED_FIELDS = ("vote_account", "mev_rewards", "active_stake")


def parse_price_charts(responses_df: DataFrame) -> DataFrame:
    """Parse price charts into entries of ``millis`` and ``usd``, rounded half-even to the cent."""

    def parse_price_point(pair: Column) -> Column:
        millis, usd = (json_number(get(pair, index), "double") for index in (0, 1))
        # Fall back to the double if the price overflows a decimal; it then has no cents to round.
        usd = coalesce(bround(json_number(get(pair, 1)), 2).cast("double"), usd)
        return when(size(pair) == 2, struct(millis.alias("millis"), usd.alias("usd")))

    pairs = try_variant_get("document", "$.prices", "array<array<variant>>")
    return _validate_responses(
        responses_df, transform(pairs, parse_price_point), ("millis", "usd")
    )


def parse_vote_accounts(
    responses_df: DataFrame, fields: Sequence[str] = tuple(VOTE_ACCOUNT_FIELDS)
) -> DataFrame:
    """Parse vote account responses into current, then delinquent entries, tagged with ``status``.

    Type checking dominates the cost, so request only the ``fields`` you need.
    """
    parsers = {
        name: VOTE_ACCOUNT_FIELDS[name]
        for name in (*fields, *VOTE_ACCOUNT_REQUIRED_FIELDS)
    }
    account_arrays = [
        _parse_object_array(f"$.result.{status}", parsers, lit(status).alias("status"))
        for status in ("current", "delinquent")
    ]
    return _validate_responses(
        responses_df, concat(*account_arrays), VOTE_ACCOUNT_REQUIRED_FIELDS
    )


def parse_mev_validators(
    responses_df: DataFrame,
    fields: Sequence[str] = tuple(MEV_FIELDS),
    required: Sequence[str] = MEV_REQUIRED_FIELDS,
) -> DataFrame:
    """Parse per-validator MEV responses into entries containing ``fields`` and ``required``."""
    parsers = {name: MEV_FIELDS[name] for name in (*fields, *required)}
    return _validate_responses(
        responses_df, _parse_object_array("$.validators", parsers), required
    )


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their rejection reasons."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "response_id", "fetched_at", "reason"
    )


def _parse_object_array(
    path: str, parsers: FieldParsers, *extra_cols: Column
) -> Column:
    """Parse the JSON object array at ``path`` into typed structs, appending ``extra_cols``."""
    variant_fields = ", ".join(f"{name}: variant" for name in parsers)

    def parse_item(item: Column) -> Column:
        return struct(
            *[parse(item[name]).alias(name) for name, parse in parsers.items()],
            *extra_cols,
        )

    return transform(
        try_variant_get("document", path, f"array<struct<{variant_fields}>>"),
        parse_item,
    )


def _validate_responses(
    responses_df: DataFrame, entries: Column, required: Sequence[str]
) -> DataFrame:
    def is_missing_required_field(entry: Column) -> Column:
        return reduce(
            operator.or_, (isnull(entry[name]) for name in required), lit(False)
        )

    reason = (
        when(isnull("body") | col("body").rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(isnull("document"), "not_json")
        .when(isnull("entries"), "missing_list")
        .when(exists("entries", is_missing_required_field), "bad_entry")
    )
    return (
        with_parsed_document(responses_df)
        .withColumn("entries", entries)
        .withColumn("reason", reason)
        .drop("document")
    )
