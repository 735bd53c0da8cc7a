"""Cluster repositories by delivery metrics, so that each can be compared with its peers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    try_divide,
)

from leadline.cluster import materialize, run_concurrently
from leadline.functions.measures import is_released, lead_days

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
KMEANS_SEEDS = (1, 2, 3, 4)

# Each repository has only four features, so this many partitions is enough for hundreds of millions of repositories.
NUM_PARTITIONS = 16


def compute_delivery_metrics(commits: DataFrame) -> DataFrame:
    """Compute commit count, unreleased share, delivery count and mean lead time for each repository with a release."""
    return (
        commits.groupBy("repo_name")
        .agg(
            count("*").alias("commit_count"),
            (count_if(~is_released()) / count("*")).alias("unreleased_share"),
            count_distinct("release_timestamp").alias("deliveries"),
            try_divide(F.sum(lead_days()), count_if(is_released())).alias(
                "mean_lead_days"
            ),
        )
        .where(col("deliveries") > 0)
    )


def cluster_repos_by_delivery(commits: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return the delivery metrics with a k-means ``cluster_id``, numbered in ascending order of repository size."""
    metrics = materialize(compute_delivery_metrics(commits))
    features = [
        log1p("commit_count"),
        col("unreleased_share"),
        log1p("deliveries"),
        log1p(greatest("mean_lead_days", lit(0.0))),
    ]
    summary = metrics.agg(
        count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    )
    repo_count, means, stddevs = summary.first()
    if not repo_count:
        return metrics.withColumn("cluster_id", lit(0))
    feature_vector = array_to_vector(array(*map(_z_score, features, means, stddevs)))

    # k-means samples its initial centroids by row position, so partitioning and row order must be deterministic.
    partitioned = metrics.repartition(NUM_PARTITIONS, "repo_name").sortWithinPartitions(
        "repo_name"
    )
    points = partitioned.withColumn("features", feature_vector)

    def fit(seed: int) -> KMeansModel:
        """Fit k-means with the row solver, the only one that handles fewer distinct points than clusters."""
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row"
        ).fit(points)

    best_model = min(
        run_concurrently(commits.sparkSession, fit, KMEANS_SEEDS),
        key=lambda model: round(model.summary.trainingCost, 6),
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_id = get(
        lit([sorted(centroids).index(centroid) for centroid in centroids]), "prediction"
    )
    return best_model.transform(points).select(
        *metrics.columns, cluster_id.alias("cluster_id")
    )


def _z_score(axis: Column, mean: float, deviation: float) -> Column:
    return (axis - mean) / deviation if deviation > 1e-12 else lit(0.0)
