"""Segment active validators into economic profiles using k-means on stake and revenue sources."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from stakescope.scratch import checkpoint

FEATURE_COLUMNS = ("activated_stake_sol", "voting_sol", "block_fees_sol", "mev_sol")

# K-means can converge to a poor local optimum or produce an empty cluster. In that case it is
# retried with the next seed, until the unexplained variance ratio is at most the threshold.
SEEDS = range(5)
GOOD_FIT_THRESHOLD = 0.45


def segment_validators(revenue_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each vote key a ``segment``, numbered from 1 by descending mean stake.

    All four features are heavy-tailed, so they are log-transformed and standardised first.
    """
    profiles_df = checkpoint(
        revenue_df.filter("vote_pubkey IS NOT NULL")
        .groupBy("vote_pubkey")
        .agg(*[F.max(name).alias(name) for name in FEATURE_COLUMNS])
    )
    features, num_validators = _standardise_features(profiles_df)
    if not features:
        return profiles_df.withColumn("segment", lit(1).cast("long"))

    features_df = profiles_df.withColumn("features", array_to_vector(array(*features)))
    clustered_df = _fit(
        features_df, num_segments, variance=num_validators * len(features)
    ).transform(features_df)
    mean_stakes = (
        clustered_df.groupBy("prediction").agg(avg("activated_stake_sol")).collect()
    )
    ranked_clusters = [
        cluster
        for cluster, stake in sorted(mean_stakes, key=lambda row: (-row[1], row[0]))
    ]
    segment = array_position(lit(ranked_clusters), F.col("prediction"))
    return clustered_df.select(*profiles_df.columns, segment.alias("segment"))


def _standardise_features(profiles_df: DataFrame) -> tuple[list[Column], int]:
    """Return the non-constant log features, scaled to mean 0 and variance 1, and the row count."""
    log_cols = [log1p(greatest(name, lit(0.0))) for name in FEATURE_COLUMNS]
    stat_exprs = [
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col)) for col in log_cols
    ]
    num_validators, *stats = profiles_df.agg(count("*"), *stat_exprs).first()
    features = [
        (col - mean) / stddev
        for col, (mean, stddev, varies) in zip(log_cols, stats)
        if varies
    ]
    return features, num_validators


def _fit(features_df: DataFrame, num_segments: int, variance: float) -> KMeansModel:
    def compute_fit_cost(model: KMeansModel) -> tuple[int, float]:
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_segments - num_non_empty, model.summary.trainingCost / variance

    models = []
    for seed in SEEDS:
        models.append(
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)
        )
        if compute_fit_cost(models[-1]) <= (0, GOOD_FIT_THRESHOLD):
            break
    return min(models, key=compute_fit_cost)
