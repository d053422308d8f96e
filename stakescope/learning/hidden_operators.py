"""Detect validators that probably share an operator despite having no node key in common.

Machines run by one operator tend to go down, upgrade, change commission and move stake together,
though each misses some of these *incidents* and has others of its own. Any three nearby incidents
in a validator's history form a *fingerprint*, which serves as a blocking key. Validators sharing
a fingerprint are each compared with a single anchor, so the cost scales with the number of
incidents rather than pairs. Each candidate pair is scored on the full history, using the
likelihood ratio of its matches and misses under a shared operator versus independent operators.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    first,
    floor,
    format_string,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    unix_date,
    unix_seconds,
)

from stakescope.functions.dates import epoch_date, epoch_of
from stakescope.operators.components import connected_components
from stakescope.operators.joins import lookup, union_all
from stakescope.operators.ownership import find_linked_vote_keys, with_operator
from stakescope.operators.periods import broadcast_calendar
from stakescope.operators.ranking import rank_rows
from stakescope.operators.staging import stage_rewards, stage_snapshots
from stakescope.scratch import checkpoint
from stakescope.session import run_concurrently

# A change in log stake between two snapshots above this counts as an event, not normal drift.
STAKE_CHANGE_THRESHOLD = 0.2

# The threshold between two monitor polls is lower, because stake has far less time to drift.
POLLED_STAKE_CHANGE_THRESHOLD = 0.09

# An event at most this many hours after the previous one is part of the same incident, such as
# rewards missed during an outage. Weekly sources need a longer gap than the monitor polls.
WEEKLY_INCIDENT_GAP_HOURS = 7 * 24
POLLED_INCIDENT_GAP_HOURS = 6

# Events affecting more than this share of validators are treated as network-wide and ignored.
MAX_NETWORK_SHARE = 0.25

# A fingerprint is three incidents from a sliding window of this many consecutive incidents.
FINGERPRINT_SPAN = 6


def _events(df: DataFrame, hour: Column, gap_hours: int, *kind_exprs: str) -> DataFrame:
    """Emit one event per row for each SQL expression in ``kind_exprs`` that is not null."""
    kind = explode(array_compact(array(*map(expr, kind_exprs)))).alias("kind")
    return df.select(
        "vote_pubkey", hour.alias("hour"), lit(gap_hours).alias("echo"), kind
    )


def _daily_events(df: DataFrame, day: Column, *kind_exprs: str) -> DataFrame:
    return _events(
        df, unix_date(day).cast("long") * 24, WEEKLY_INCIDENT_GAP_HOURS, *kind_exprs
    )


def _polled_events(polls: DataFrame) -> DataFrame:
    window = Window.partitionBy("vote_pubkey").orderBy("hour")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    state_aggs = {
        "is_down": "bool_or(status = 'delinquent')",
        "commission": "max(commission)",
        "version": "max(client_version)",
        "log_stake": "log1p(max(activated_stake_lamports))",
    }
    hourly_states = (
        polls.filter("vote_pubkey IS NOT NULL")
        .groupBy("vote_pubkey", floor(unix_seconds("polled_at") / 3600).alias("hour"))
        .agg(*[expr(agg_sql).alias(name) for name, agg_sql in state_aggs.items()])
        .withColumns(
            {f"old_{name}": last(name, True).over(preceding) for name in state_aggs}
        )
        .withColumn("change", expr("log_stake - old_log_stake"))
    )
    return _events(
        hourly_states,
        col("hour"),
        POLLED_INCIDENT_GAP_HOURS,
        "if(is_down AND NOT old_is_down, 'outage', NULL)",
        "if(commission <> old_commission, 'commission change', NULL)",
        "if(version <> old_version, 'client change', NULL)",
        f"if(abs(change) > {POLLED_STAKE_CHANGE_THRESHOLD}, 'stake move', NULL)",
    )


def _snapshot_events(snapshots: DataFrame) -> DataFrame:
    window = Window.partitionBy("vote_pubkey").orderBy("snapshot_date")
    lookahead = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    states = (
        stage_snapshots(snapshots.filter("vote_pubkey IS NOT NULL"))
        .groupBy("vote_pubkey", "snapshot_date")
        .agg(
            expr("bool_or(status = 'delinquent') AS is_down"),
            expr("max(commission) AS commission"),
            expr("log1p(greatest(max(activated_stake_sol), 0)) AS log_stake"),
        )
        .withColumns(
            {
                "was_down": lag("is_down", default=False).over(window),
                "back_up": expr("min(if(is_down, NULL, snapshot_date))").over(
                    lookahead
                ),
                "old_commission": lag("commission").over(window),
                "change": col("log_stake") - lag("log_stake").over(window),
            }
        )
        .withColumn(
            "move", expr(f"if(abs(change) > {STAKE_CHANGE_THRESHOLD}, sign(change), 0)")
        )
        .withColumn("last_move", lag("move", default=0).over(window))
    )
    # An outage or a withdrawal often lasts for weeks, so emit an event only when it starts.
    return _daily_events(
        states,
        col("snapshot_date"),
        "if(is_down AND NOT was_down, concat_ws(' until ', 'outage', back_up), NULL)",
        "if(commission <> old_commission, 'commission to ' || commission, NULL)",
        "if(move <> 0 AND move <> last_move, if(move > 0, 'stake in', 'stake out'), NULL)",
    )


def _reward_events(rewards: DataFrame) -> DataFrame:
    window = Window.partitionBy("vote_pubkey").orderBy("epoch")
    paid_epochs = (
        stage_rewards(rewards.filter("block_timestamp IS NOT NULL"))
        .select(
            expr("pubkey AS vote_pubkey"), epoch_of("block_timestamp").alias("epoch")
        )
        .groupBy("vote_pubkey")
        .agg(collect_set("epoch").alias("epochs"))
        .select("vote_pubkey", explode("epochs").alias("epoch"))
        .withColumn("missed", lead("epoch").over(window) - col("epoch") - 1)
        .withColumn(
            "always_missed", F.min("missed").over(Window.partitionBy("vote_pubkey"))
        )
    )
    # Some validators are only paid every other epoch, so only flag gaps above their minimum gap.
    payout_gap_sql = (
        "if(missed > always_missed, 'unpaid for ' || missed || ' epochs', NULL)"
    )
    return _daily_events(paid_epochs, epoch_date(col("epoch") + 1), payout_gap_sql)


def _client_events(mev: DataFrame) -> DataFrame:
    window = Window.partitionBy("vote_pubkey", "software").orderBy("epoch")
    client_usage = (
        mev.filter("vote_account IS NOT NULL")
        .groupBy(expr("vote_account AS vote_pubkey"), "epoch")
        .agg(
            expr("bool_or(running_jito) AS client"),
            expr("bool_or(running_bam) AS variant"),
        )
        .unpivot(["vote_pubkey", "epoch"], ["client", "variant"], "software", "runs")
        .filter("runs IS NOT NULL")
        .withColumn("switches", col("runs") != lag("runs").over(window))
        .withColumn("just_switched", lag("switches").over(window))
    )
    # An immediate rollback counts as part of the original switch.
    switch_sql = """
        if(switches AND just_switched IS NOT TRUE, software || if(runs, ' on', ' off'), NULL)
    """
    return _daily_events(client_usage, epoch_date(col("epoch")), switch_sql)


def extract_behaviour_events(
    snapshots: DataFrame, rewards: DataFrame, mev: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return the anomalous events of each ``vote_pubkey``, by ``hour`` and ``kind``."""
    weekly_events = [
        _snapshot_events(snapshots),
        _reward_events(rewards),
        _client_events(mev),
    ]
    return union_all([*weekly_events, _polled_events(polls)])


def build_incident_histories(events: DataFrame, validator_count: int) -> DataFrame:
    """Sessionize each validator's events into an ordered incident history and checkpoint it.

    Events within an incident are not independent, so the rarest one represents it. ``chance`` is
    the probability that an unrelated validator has that event. Events unique to one validator
    are dropped. A history's size is bounded by the time range covered. Validators (``number``)
    and events (``code``) get integer surrogate keys to reduce shuffle size.
    """
    day = date_from_unix_date(floor(col("hour") / 24).cast("int"))
    hour = pmod("hour", 24)
    event_name = format_string("%s %02d:00 %s", day.cast("string"), hour, "kind")
    events = events.withColumn("event", event_name)
    base_rates = (
        events.groupBy("event")
        .agg(expr(f"(count(*) - 1) / {max(validator_count - 1, 1)} AS chance"))
        .filter(f"chance > 0 AND chance <= {MAX_NETWORK_SHARE}")
    )
    event_codes = rank_rows(base_rates, ["event"]).selectExpr(
        "event", "chance", "int(rank) AS code"
    )
    window = Window.partitionBy("vote_pubkey").orderBy("hour")
    incident_sql = "struct(rarest.event, rarest.chance, rarest.code)"
    return checkpoint(
        events.join(broadcast_calendar(event_codes), "event")
        .withColumn("is_new", col("hour") - lag("hour").over(window) > col("echo"))
        .withColumn("incident", count_if("is_new").over(window))
        .groupBy("vote_pubkey", "incident")
        .agg(expr("min(struct(chance, event, code)) AS rarest"))
        .groupBy("vote_pubkey")
        .agg(expr(f"sort_array(collect_list({incident_sql})) AS history"))
        .withColumn("number", monotonically_increasing_id())
    )


def _generate_candidate_pairs(histories: DataFrame) -> DataFrame:
    """Pair the validators that share a fingerprint with one anchor, chosen by hash per fingerprint.

    Each window partition has one row per validator with that fingerprint. ``MAX_NETWORK_SHARE``
    limits skew by excluding the most common events.
    """
    offsets = [list(pair) for pair in combinations(range(1, FINGERPRINT_SPAN), 2)]
    slices_sql = f"transform(history, (it, i) -> slice(history.event, i + 1, {FINGERPRINT_SPAN}))"
    fingerprints = (
        histories.select(
            "vote_pubkey", "number", explode(expr(slices_sql)).alias("run")
        )
        .withColumn("step", explode(lit(offsets)))
        .filter("step[1] < size(run)")
        .withColumn("fingerprint", expr("xxhash64(run[0], run[step[0]], run[step[1]])"))
        .selectExpr(
            "number", "fingerprint", "xxhash64(vote_pubkey, fingerprint) AS draw"
        )
    )
    window = Window.partitionBy("fingerprint").orderBy("draw")
    pairs = fingerprints.withColumn("anchor", first("number").over(window))
    symmetric_pairs_sql = (
        "stack(2, number, anchor, anchor, number) AS (number, partner_number)"
    )
    return pairs.filter("number <> anchor").selectExpr(symmetric_pairs_sql).distinct()


def score_candidate_pairs(histories: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return candidate pairs with their ``shared_events`` and log likelihood ratio (``evidence``).

    Under the shared-operator hypothesis, the partner has each of a validator's incidents with a
    single unknown probability. Under the null hypothesis, it has each at that incident's base
    rate. The ratio has mean 1 under the null, so at most one in x unrelated pairs reaches x.

    ``number`` and ``passthrough_cols`` are returned for both validators, with the partner's
    columns prefixed by ``partner_``.
    """
    partner_aliases = {
        name: f"partner_{name}" for name in ("number", *passthrough_cols)
    }
    partners = histories.selectExpr(
        "vote_pubkey AS partner", "history.code AS theirs", *partner_aliases
    )
    null_log_likelihood = """aggregate(history, 0D, (sum, it) ->
        sum + ln(if(array_contains(theirs, it.code), it.chance, 1 - it.chance)))"""
    # Bind ``hits`` as a lambda argument so it is evaluated once, even if a filter inlines this.
    linked_log_likelihood = """transform(array(size(array_intersect(history.code, theirs))), hits ->
        aggregate(sequence(1, hits), -ln(size(history) + 1), (sum, hit) ->
            sum + ln(hit / (size(history) - hits + hit))))[0]"""
    shared_events_sql = "filter(history, it -> array_contains(theirs, it.code)).event"
    # Join the full history last, so that each pair is shuffled with only the partner's event codes.
    return (
        _generate_candidate_pairs(histories)
        .join(partners.withColumnsRenamed(partner_aliases), "partner_number")
        .join(histories, "number")
        .selectExpr(
            "vote_pubkey",
            "partner",
            f"{linked_log_likelihood} - {null_log_likelihood} AS evidence",
            f"array_join({shared_events_sql}, '; ') AS shared_events",
            *partner_aliases,
            *partner_aliases.values(),
        )
    )


def find_hidden_operator_groups(
    snapshots: DataFrame,
    rewards: DataFrame,
    mev: DataFrame,
    polls: DataFrame,
    odds: float = 100,
) -> DataFrame:
    """Group vote keys that have correlated incidents but belong to different known operators.

    The evidence threshold is set so that, if incidents were independent, at most one validator
    in ``odds`` would have a false match. Raise ``odds`` for fewer, higher-confidence groups. The
    groups are candidates for manual review, so each member includes its strongest evidence. An
    unmatched key forms a singleton group.
    """
    keys = checkpoint(
        snapshots.filter("vote_pubkey IS NOT NULL").select("vote_pubkey").distinct()
    )
    validator_count = max(keys.count(), 1)
    events = extract_behaviour_events(snapshots, rewards, mev, polls).join(
        keys, "vote_pubkey"
    )
    linked_keys, histories = run_concurrently(
        snapshots.sparkSession,
        lambda: find_linked_vote_keys(snapshots),
        lambda: build_incident_histories(checkpoint(events), validator_count),
    )
    labelled_histories = lookup(
        histories, linked_keys.toDF("vote_pubkey", "operator"), "vote_pubkey"
    )
    matches = checkpoint(
        score_candidate_pairs(labelled_histories, "operator")
        .filter("(operator = partner_operator) IS NOT TRUE")
        .filter(col("evidence") >= math.log(validator_count * odds))
        .select("number", "partner_number", "evidence", "shared_events")
    )

    components = connected_components(matches.select("number", "partner_number"))
    evidence = matches.groupBy("number").agg(
        expr("max(struct(evidence, shared_events)) AS best")
    )
    matched_keys = (
        histories.select("vote_pubkey", "number")
        .join(components.toDF("number", "component"), "number")
        .join(evidence, "number", "left")
    )
    members = checkpoint(
        with_operator(keys, linked_keys, "vote_pubkey").join(
            matched_keys, "vote_pubkey", "left"
        )
    )
    matched_members = members.filter("component IS NOT NULL")
    group_stats = matched_members.groupBy("component").agg(
        expr("min(vote_pubkey) AS group_id"),
        expr("count(*) AS group_size"),
        expr("count(DISTINCT operator) AS known_operators"),
    )
    return lookup(members, group_stats, "component").selectExpr(
        "vote_pubkey",
        "coalesce(group_id, vote_pubkey) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(known_operators, 1) AS known_operators",
        "best.shared_events",
        f"{validator_count - 1} * exp(-best.evidence) AS chance_of_match",
    )
