"""Archive expired snapshots, along with abandoned commits that would otherwise count as unreleased indefinitely."""

from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from leadline.cluster import materialize, run_concurrently
from leadline.functions.measures import is_released
from leadline.functions.times import utc_now, timestamp_ntz_lit
from leadline.history.refs import filter_by_repos, distinct_repo_names
from leadline.operators.graph.blocks import Graph
from leadline.operators.graph.labels import lowest_labels
from leadline.operators.joins import join_lookup, prefilter_by_keys
from leadline.schemas import (
    BRANCHES,
    COMMIT_EDGES,
    COMMIT_KEY,
    COMMITS,
    RELEASES,
    SNAPSHOT_KEY,
    SNAPSHOTS,
)
from leadline.sources.store import Change, Store
from leadline.warehouse.incremental import reopen_unreleased

DEFAULT_RETENTION_DAYS = 90


class RetentionResult(NamedTuple):
    """Result of a retention run.

    ``spared`` lists the repositories for which commit archival was skipped. ``left_over`` maps each superseded
    directory that still exists to its size in bytes.
    """

    spared: DataFrame
    left_over: dict[str, int]


def archive_old_rows(
    store: Store,
    archive: Store,
    as_of: datetime | None = None,
    days_to_keep: int = DEFAULT_RETENTION_DAYS,
) -> RetentionResult:
    """Archive snapshots older than ``days_to_keep``, their branch rows, and the commits reachable only from them.

    A repository's current snapshot (the latest with branch rows), any later snapshots and all released commits are
    always retained. If a current branch tip is missing from the stored commits, reachability cannot be determined,
    so the repository retains all its commits and is reported in ``spared``.

    The archive is committed first and its writes are idempotent, so an interrupted run loses no data and can be
    completed by rerunning it. Only tables with rows to remove are rewritten.
    """
    if archive.location == store.location:
        raise ValueError("The archive needs a location of its own")
    archive.check_reachable()
    snapshots, branches, commits = store.read_all(SNAPSHOTS, BRANCHES, COMMITS)
    non_empty = snapshots.join(branches.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY)
    current = materialize(
        non_empty.groupBy("repo_name").agg(F.max("snapshot_id").alias("snapshot_id"))
    )
    is_old = col("snapshot_timestamp") < timestamp_ntz_lit(
        (as_of or utc_now()) - timedelta(days=days_to_keep)
    )
    old_snapshots = join_lookup(
        snapshots.where(is_old), current.toDF("repo_name", "current_id"), ["repo_name"]
    )
    tips = (
        join_lookup(branches, current, SNAPSHOT_KEY, "left_semi")
        .select(*COMMIT_KEY)
        .distinct()
    )
    queries = [
        old_snapshots.where(col("snapshot_id") < col("current_id"))
        .select(*SNAPSHOT_KEY)
        .distinct(),
        tips.join(prefilter_by_keys(commits, tips, COMMIT_KEY), COMMIT_KEY, "left_anti")
        .select("repo_name")
        .distinct(),
    ]
    expired, skipped_repos = run_concurrently(store.spark, materialize, queries)
    repos_to_prune = distinct_repo_names(
        expired.join(skipped_repos, "repo_name", "left_anti")
    )
    abandoned = materialize(_find_expired_commits(store, expired, repos_to_prune))

    expired_keys = {
        SNAPSHOTS: expired,
        BRANCHES: expired,
        COMMITS: abandoned,
        COMMIT_EDGES: abandoned,
    }
    expired_keys = {
        table: keys.toDF(*table.key[:2])
        for table, keys in expired_keys.items()
        if not keys.isEmpty()
    }
    if expired_keys:
        to_archive, to_retain = (
            {
                table: join_lookup(store.read(table), keys, keys.columns, how)
                for table, keys in expired_keys.items()
            }
            for how in ("left_semi", "left_anti")
        )
        archive.commit(
            archive.merging(table, df.distinct()) for table, df in to_archive.items()
        )
        rewrites = [Change("replace", table, df) for table, df in to_retain.items()]
        store.commit(
            [
                *rewrites,
                *reopen_unreleased(store, abandoned.select("repo_name").distinct()),
            ]
        )
        store.expire()
    return RetentionResult(
        skipped_repos.join(expired, "repo_name", "left_semi"), store.leftovers()
    )


def _find_expired_commits(
    store: Store, expired_snapshots: DataFrame, repos: DataFrame
) -> DataFrame:
    """Return the unreleased commits that are reachable only from expired snapshots.

    Propagates the minimum label in one traversal of the stored edges, so retained (false) overrides expired (true).
    """
    stored = store.read_all(BRANCHES, RELEASES, COMMITS, COMMIT_EDGES)
    branches, releases, commits, edges = (filter_by_repos(df, repos) for df in stored)
    labeled_branches = join_lookup(
        branches, expired_snapshots.withColumn("label", lit(True)), SNAPSHOT_KEY, "left"
    )
    inputs = [
        labeled_branches.select(*COMMIT_KEY, "label").fillna(False).distinct(),
        releases.select(*COMMIT_KEY, lit(False).alias("label")),
        commits.select(
            *COMMIT_KEY,
            col("commit_timestamp").alias("author_ts"),
            (~is_released()).alias("is_waiting"),
        ),
        edges.withColumnRenamed("commit_child_hash", "commit_hash"),
    ]
    combined = materialize(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs)
    )
    graph = Graph.by_size(combined).merge_rows(
        collect_set("commit_parent_hash").alias("parents"),
        *[F.min(name).alias(name) for name in ("author_ts", "is_waiting", "label")],
    )
    return (
        lowest_labels(graph.cut("author_ts"))
        .rows()
        .where(col("label") & col("is_waiting"))
        .select(*COMMIT_KEY)
    )
