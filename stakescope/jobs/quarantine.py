"""Validate landed API responses and quarantine those that cannot be loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stakescope.operators.quality import union_with_label
from stakescope.sources.landed import LandingReader
from stakescope.sources.responses import (
    parse_mev_validators,
    parse_price_charts,
    parse_vote_accounts,
)
from stakescope.sources.stores import Workspace

VALIDATED_RESPONSES = "judged_responses"


def quarantine_responses(landed: LandingReader, workspace: Workspace) -> DataFrame:
    """Write each response, with its body and reason, to ``verdict=accepted`` or ``rejected``.

    Both partitions come from a single write, so every response is in exactly one of them.
    """
    parsed = {
        "price_responses": parse_price_charts(landed.table("price_responses")),
        "vote_account_responses": parse_vote_accounts(
            landed.pages("vote_account_responses"), fields=()
        ),
        "mev_validator_responses": parse_mev_validators(
            landed.pages("mev_validator_responses"), fields=()
        ),
    }
    responses = union_with_label(
        {name: df.drop("entries") for name, df in parsed.items()}, "source"
    )
    responses = responses.withColumn(
        "verdict", expr("if(reason IS NULL, 'accepted', 'rejected')")
    )
    workspace.lake.replace(VALIDATED_RESPONSES, responses, "verdict")
    return workspace.lake.read(VALIDATED_RESPONSES)
