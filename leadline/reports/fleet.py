"""Cross-repository reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
    xxhash64,
)

from leadline.cluster import materialize
from leadline.functions.measures import is_released, lead_days, truncated_mean
from leadline.functions.times import (
    to_day,
    in_period,
    seconds_between,
    shift_month,
    timestamp_ntz_lit,
)
from leadline.operators.joins import join_lookup
from leadline.operators.ordering import with_previous, with_running_total
from leadline.reports.branches import get_latest_tips
from leadline.schemas import SNAPSHOT_KEY

# 2^14 registers: about 8 KB per sketch and a standard error below 1 percent.
SKETCH_PRECISION = 14


def repo_scorecard(
    repos: DataFrame,
    releases: DataFrame,
    commits: DataFrame,
    snapshots: DataFrame,
    branches: DataFrame,
    as_of: date,
) -> DataFrame:
    """Summarize each repository's releases, throughput and lead time over the year before ``as_of``.

    Also counts unreleased commits and branches, and ranks the repositories by lead time.
    """
    in_past_year = in_period(
        "release_timestamp",
        shift_month(as_of, -12) + timedelta(days=as_of.day - 1),
        as_of,
    )
    release_counts = (
        releases.where(in_past_year)
        .groupBy("repo_name")
        .agg(count("*").alias("release_count"))
    )
    commit_counts = commits.groupBy("repo_name").agg(
        count_if(in_past_year).alias("released_commits"),
        truncated_mean(when(in_past_year, lead_days())).alias("average_lead_time"),
        count_if(~is_released()).alias("unreleased_commits"),
    )
    branch_counts = (
        get_latest_tips(snapshots, branches, commits.where(~is_released()))
        .where(isnotnull("commit_timestamp"))
        .groupBy("repo_name")
        .agg(count("*").alias("unreleased_branches"))
    )
    scorecard = materialize(
        repos.join(release_counts, "repo_name", "left")
        .join(commit_counts, "repo_name", "left")
        .join(branch_counts, "repo_name", "left")
        .fillna(
            0,
            [
                "release_count",
                "released_commits",
                "unreleased_commits",
                "unreleased_branches",
            ],
        )
    )
    tie_counts = (
        scorecard.where(col("average_lead_time").isNotNull())
        .groupBy("average_lead_time")
        .count()
    )
    ranks = with_running_total(
        tie_counts, [], ["average_lead_time"], col("count"), "up_to"
    ).select("average_lead_time", (col("up_to") - col("count") + 1).alias("lead_rank"))
    return join_lookup(scorecard, ranks, ["average_lead_time"], "left").select(
        *scorecard.columns, "lead_rank"
    )


def snapshot_health(
    repos: DataFrame,
    snapshots: DataFrame,
    branches: DataFrame,
    commits: DataFrame,
    as_of: date,
    overdue_after_days: int = 30,
) -> DataFrame:
    """Report each repository's snapshot freshness, empty snapshots, longest gap and branch tips not yet loaded."""
    branch_counts = branches.groupBy(*SNAPSHOT_KEY).count()
    snapshot_stats = (
        with_previous(
            snapshots,
            ["repo_name"],
            ["snapshot_timestamp", "snapshot_id"],
            {"prior": "snapshot_timestamp"},
        )
        .join(branch_counts, SNAPSHOT_KEY, "left")
        .groupBy("repo_name")
        .agg(
            count("*").alias("snapshot_count"),
            count_if(col("count").isNull()).alias("empty_snapshots"),
            F.max("snapshot_timestamp").alias("last_snapshot"),
            floor(F.max(seconds_between("prior", "snapshot_timestamp")) / 60).alias(
                "longest_gap_minutes"
            ),
        )
    )
    unknown_tip_counts = (
        get_latest_tips(snapshots, branches, commits)
        .where(isnull("commit_timestamp"))
        .groupBy("repo_name")
        .agg(count("*").alias("unknown_tips"))
    )
    is_fresh = col("last_snapshot") >= timestamp_ntz_lit(
        as_of - timedelta(days=overdue_after_days)
    )
    return (
        repos.join(snapshot_stats, "repo_name", "left")
        .join(unknown_tip_counts, "repo_name", "left")
        .fillna(0, ["snapshot_count", "empty_snapshots", "unknown_tips"])
        .withColumn("overdue", ~is_fresh.eqNullSafe(True))
    )


def monthly_activity_sketches(commit_log: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches, which can be merged to estimate distinct counts over any set of months."""
    return (
        commit_log.where(col("author_ts").isNotNull())
        .groupBy(trunc(to_day("author_ts"), "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("commit_hash"), SKETCH_PRECISION).alias(
                "commit_sketch"
            ),
            hll_sketch_agg(xxhash64("repo_name"), SKETCH_PRECISION).alias(
                "repo_sketch"
            ),
        )
    )


def distinct_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct commits and active repositories per month, per year and overall.

    Commits shared between forks are counted once.
    """
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("commit_sketch")).alias(
                "distinct_commits"
            ),
            hll_sketch_estimate(hll_union_agg("repo_sketch")).alias("active_repos"),
        )
    )
