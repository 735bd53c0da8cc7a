"""Reports on branch changes between snapshots.

A snapshot without branch rows may come from an interrupted run, so comparisons skip it. Non-empty
snapshots are numbered from 1 within each repository.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, isnotnull, max_by, when

from leadline.cluster import materialize
from leadline.functions.measures import is_released
from leadline.functions.ref_names import branch_prefix
from leadline.functions.times import calendar_days_between
from leadline.operators.joins import join_lookup, prefilter_by_keys
from leadline.operators.ordering import with_row_number
from leadline.operators.runs import find_consecutive_runs
from leadline.schemas import COMMIT_KEY, SNAPSHOT_KEY

POSITION_KEY = ["repo_name", "position"]


def get_non_empty_snapshots(snapshots: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the snapshots that have branch rows, with the row count in ``branch_rows``."""
    return snapshots.join(
        branches.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("branch_rows")),
        SNAPSHOT_KEY,
    )


def build_snapshot_timeline(snapshots: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the non-empty snapshots with a ``position`` row number per repository, ordered by snapshot id."""
    non_empty_snapshots = get_non_empty_snapshots(snapshots, branches)
    return materialize(
        with_row_number(non_empty_snapshots, ["repo_name"], ["snapshot_id"], "position")
    )


def with_timeline_position(branches: DataFrame, timeline: DataFrame) -> DataFrame:
    """Join branch rows to the timeline to add their snapshot's ``position``."""
    return join_lookup(
        branches, timeline.select(*SNAPSHOT_KEY, "position"), SNAPSHOT_KEY
    )


def get_latest_tips(
    snapshots: DataFrame, branches: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return the branch rows of each repository's latest snapshot by id, with snapshot and tip timestamps.

    ``commit_timestamp`` is null when the tip is missing from ``commits``.
    """
    latest_snapshots = snapshots.groupBy("repo_name").agg(
        F.max("snapshot_id").alias("snapshot_id"),
        max_by("snapshot_timestamp", "snapshot_id").alias("snapshot_timestamp"),
    )
    latest_branches = materialize(join_lookup(branches, latest_snapshots, SNAPSHOT_KEY))
    return join_lookup(
        latest_branches,
        prefilter_by_keys(commits, latest_branches, COMMIT_KEY),
        COMMIT_KEY,
        "left",
    )


def branch_churn(snapshots: DataFrame, branches: DataFrame) -> DataFrame:
    """Count created, moved, unchanged and deleted branches in each non-empty snapshot versus the previous one."""
    timeline = build_snapshot_timeline(snapshots, branches)
    tips = with_timeline_position(branches, timeline)
    retained_counts = (
        tips.join(
            shift_positions(tips, 1, "branch_name", old_hash="commit_hash"),
            [*POSITION_KEY, "branch_name"],
        )
        .groupBy(*POSITION_KEY)
        .agg(
            F.count("*").alias("kept"),
            count_if(col("commit_hash") == col("old_hash")).alias("unchanged"),
        )
    )
    previous_snapshots = shift_positions(
        timeline, 1, previous_snapshot_id="snapshot_id", previous_rows="branch_rows"
    )
    return (
        timeline.join(previous_snapshots, POSITION_KEY, "left")
        .join(retained_counts, POSITION_KEY, "left")
        .fillna(0, ["kept", "unchanged", "previous_rows"])
        .select(
            *SNAPSHOT_KEY,
            "snapshot_timestamp",
            "previous_snapshot_id",
            (col("branch_rows") - col("kept")).alias("created"),
            (col("kept") - col("unchanged")).alias("moved"),
            "unchanged",
            (col("previous_rows") - col("kept")).alias("deleted"),
        )
    )


def branch_tip_history(snapshots: DataFrame, branches: DataFrame) -> DataFrame:
    """Build a lossless SCD Type 2 branch history: one row per run of consecutive snapshots with the same tip."""
    return _find_snapshot_runs(
        snapshots, branches, ["repo_name", "branch_name", "commit_hash"]
    ).select(
        "repo_name",
        "branch_name",
        "first_snapshot_id",
        "last_snapshot_id",
        "commit_hash",
        (col("run_last") - col("run_first") + 1).alias("snapshot_count"),
        "valid_from",
        "valid_to",
    )


def branch_lifetimes(snapshots: DataFrame, branches: DataFrame) -> DataFrame:
    """Aggregate branch lifetimes, up to deletion, by name prefix. A recreated branch starts a new lifetime."""
    lifetime_days = calendar_days_between("valid_from", "valid_to")
    return (
        _find_snapshot_runs(snapshots, branches, ["repo_name", "branch_name"])
        .groupBy("repo_name", branch_prefix("branch_name").alias("branch_prefix"))
        .agg(
            count_if(col("valid_to").isNull()).alias("open_lives"),
            F.count("valid_to").alias("ended_lives"),
            avg(lifetime_days).alias("mean_days"),
            F.max(lifetime_days).alias("longest_days"),
        )
    )


def stale_branches(
    snapshots: DataFrame,
    branches: DataFrame,
    commits: DataFrame,
    min_idle_days: int = 90,
) -> DataFrame:
    """Rank the idle branches in the latest non-empty snapshot. Those with a released tip are safe to delete."""
    idle_branches = (
        get_latest_tips(get_non_empty_snapshots(snapshots, branches), branches, commits)
        .select(
            "repo_name",
            "branch_name",
            "snapshot_id",
            "commit_hash",
            calendar_days_between("commit_timestamp", "snapshot_timestamp").alias(
                "idle_days"
            ),
            is_released().alias("tip_released"),
        )
        .where(col("idle_days") >= min_idle_days)
    )
    return with_row_number(
        idle_branches, ["repo_name"], [desc("idle_days"), "branch_name"], "stale_rank"
    )


def branch_status_at_snapshot(
    snapshots: DataFrame, branches: DataFrame, commits: DataFrame
) -> DataFrame:
    """Count each snapshot's branches by release status as of the snapshot time rather than today."""
    tip_counts = (
        join_lookup(branches.drop("branch_name"), commits, COMMIT_KEY, "left")
        .groupBy(
            *SNAPSHOT_KEY,
            isnotnull("commit_timestamp").alias("known"),
            "release_timestamp",
        )
        .count()
    )
    released_later = col("release_timestamp") > col("snapshot_timestamp")
    is_known = col("known")
    count = col("count")
    status_conditions = {
        "released_then": ~released_later,
        "released_later": released_later,
        "unreleased": is_known & ~is_released(),
        "unknown_tips": ~is_known,
    }
    total_wait_days = F.sum(
        when(
            released_later,
            count * calendar_days_between("snapshot_timestamp", "release_timestamp"),
        )
    )
    status_counts = (
        join_lookup(tip_counts, snapshots, SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *[
                F.sum(when(condition, count)).alias(status)
                for status, condition in status_conditions.items()
            ],
            (total_wait_days / F.sum(when(released_later, count))).alias(
                "mean_wait_days"
            ),
        )
    )
    return snapshots.join(status_counts, SNAPSHOT_KEY, "left").fillna(
        0, list(status_conditions)
    )


def shift_positions(
    df: DataFrame, offset: int, *columns: str, **aliases: str
) -> DataFrame:
    """Select the given columns with ``offset`` added to ``position``, so a join on it acts as a lag or lead."""
    position = (col("position") + offset).alias("position")
    return df.select(
        "repo_name",
        position,
        *columns,
        *[col(column).alias(alias) for alias, column in aliases.items()],
    )


def _find_snapshot_runs(
    snapshots: DataFrame, branches: DataFrame, keys: list[str]
) -> DataFrame:
    """Find runs of consecutive non-empty snapshots per ``keys``; ``valid_to`` is the next snapshot's timestamp."""
    timeline = build_snapshot_timeline(snapshots, branches)
    runs = materialize(
        find_consecutive_runs(
            with_timeline_position(branches, timeline), keys, "position"
        )
    )
    start_lookup = shift_positions(
        timeline, 0, first_snapshot_id="snapshot_id", valid_from="snapshot_timestamp"
    )
    end_lookup = shift_positions(timeline, 0, last_snapshot_id="snapshot_id").join(
        shift_positions(timeline, -1, valid_to="snapshot_timestamp"),
        POSITION_KEY,
        "left",
    )
    for bound_column, lookup in [("run_first", start_lookup), ("run_last", end_lookup)]:
        runs = join_lookup(
            runs,
            lookup.withColumnRenamed("position", bound_column),
            ["repo_name", bound_column],
        )
    return runs
