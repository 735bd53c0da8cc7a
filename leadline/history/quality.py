"""Profile commit history for data quality issues that make lead times unreliable."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    size,
    struct,
)

from leadline.cluster import materialize
from leadline.functions.times import timestamp_ntz_lit
from leadline.operators.joins import join_lookup
from leadline.schemas import COMMIT_KEY


def history_quality(commit_log: DataFrame, scanned_at: datetime) -> DataFrame:
    """Count duplicate rows, null or skewed timestamps, and commits with missing parents per repository."""
    commits = materialize(
        commit_log.groupBy(
            *COMMIT_KEY, "author_ts", array_distinct("parents").alias("parents")
        ).count()
    )
    commit_metrics = commits.groupBy("repo_name").agg(
        count("*").alias("commit_count"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        count_if(size("parents") == 0).alias("initial_commits"),
        count_if(size("parents") > 1).alias("merge_commits"),
        count_if(col("author_ts").isNull()).alias("undated_commits"),
        count_if(col("author_ts") > timestamp_ntz_lit(scanned_at)).alias(
            "future_commits"
        ),
    )
    edges = commits.select(*COMMIT_KEY, "author_ts", explode("parents").alias("parent"))
    parents = commits.select(
        "repo_name",
        col("commit_hash").alias("parent"),
        struct("author_ts").alias("found"),
    )
    is_shallow = col("found").isNull()
    is_backdated = col("author_ts") < col("found.author_ts")
    parent_metrics = (
        join_lookup(edges, parents, ["repo_name", "parent"], "left")
        .where(is_shallow | is_backdated)
        .groupBy(*COMMIT_KEY)
        .agg(
            bool_or(is_shallow).alias("shallow"),
            bool_or(is_backdated).alias("backdated"),
        )
        .groupBy("repo_name")
        .agg(
            count_if("shallow").alias("shallow_commits"),
            count_if("backdated").alias("backdated_commits"),
        )
    )
    return commit_metrics.join(parent_metrics, "repo_name", "left").fillna(0)
