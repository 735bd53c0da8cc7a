"""Warehouse load steps. Each plans changes against a store, so that a job can commit several steps atomically."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from leadline.cluster import materialize, run_concurrently
from leadline.functions.ref_names import is_branch
from leadline.functions.times import to_warehouse_time, timestamp_ntz_lit
from leadline.history.attribution import parent_edges
from leadline.operators.joins import join_lookup
from leadline.operators.ordering import with_row_number
from leadline.schemas import (
    BRANCHES,
    COMMIT_EDGES,
    COMMITS,
    LISTING_KEY,
    REJECTS,
    RELEASES,
    REPOS,
    SNAPSHOTS,
)
from leadline.sources.store import Change, Store
from leadline.warehouse.screening import (
    ValidationResult,
    validate_rows,
    validate_branches,
)


def add_scan_timestamp(df: DataFrame, scanned_at: datetime) -> DataFrame:
    """Add a ``scanned_at`` column with the UTC scan time to a DataFrame of refs or repository names."""
    return df.withColumn("scanned_at", timestamp_ntz_lit(scanned_at))


def record_rejects(store: Store, rejected: DataFrame) -> Change:
    """Insert rows into the rejects table, skipping any that an earlier run has recorded."""
    return store.inserting(REJECTS, rejected)


def register_repos(store: Store, repos: ValidationResult) -> list[Change]:
    """Insert new repositories, leaving existing ones unchanged."""
    return [
        store.inserting(REPOS, repos.accepted),
        record_rejects(store, repos.rejected),
    ]


def assign_snapshot_ids(
    store: Store, listings: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Assign each distinct listing a new ``snapshot_id``, in chronological order, and a ``snapshot_timestamp``.

    IDs come from a single sequence shared by all repositories. It also starts above the highest ID in the
    branches table, so that orphaned branch rows are never attached to a new snapshot.
    """
    last_id = max(
        run_concurrently(store.spark, store.last_serial, [SNAPSHOTS, BRANCHES])
    )
    numbered = with_row_number(
        listings.select(*LISTING_KEY).distinct(),
        [],
        ["scanned_at", "repo_name"],
        "number",
    )
    return materialize(
        numbered.select(
            *LISTING_KEY,
            (col("number") + last_id).alias("snapshot_id"),
            to_warehouse_time("scanned_at", zone).alias("snapshot_timestamp"),
        )
    )


def append_branches(store: Store, branches: ValidationResult) -> list[Change]:
    """Append every branch tip under its listing's snapshot, whether or not it has moved."""
    return [
        Change("append", BRANCHES, branches.accepted),
        record_rejects(store, branches.rejected),
    ]


def build_branch_rows(listed_refs: DataFrame, snapshots: DataFrame) -> ValidationResult:
    """Join branch refs to their snapshots and validate them. A missing snapshot means an unregistered repository."""
    branch_refs = join_lookup(
        listed_refs.where(is_branch()), snapshots, LISTING_KEY, "left"
    )
    return validate_branches(branch_refs, unregistered_repo=col("snapshot_id").isNull())


def snapshot_branches(
    store: Store, refs: DataFrame, run_time: datetime, zone: str = "UTC"
) -> DataFrame:
    """Create and commit a snapshot of each registered repository in ``refs``. Return the new snapshots."""
    listed_refs = add_scan_timestamp(refs, run_time)
    registered = (
        listed_refs.select(*LISTING_KEY)
        .distinct()
        .join(store.read(REPOS), "repo_name", "left_semi")
    )
    snapshots = assign_snapshot_ids(store, registered, zone)
    branch_changes = append_branches(store, build_branch_rows(listed_refs, snapshots))
    store.commit([Change("append", SNAPSHOTS, snapshots), *branch_changes])
    return SNAPSHOTS.conform(snapshots)


def get_latest_releases(releases: DataFrame) -> DataFrame:
    """Return the latest row for each release, by ``scanned_at``."""
    latest = F.max(struct("scanned_at", *RELEASES.values)).alias("newest")
    return releases.groupBy(*RELEASES.key).agg(latest).select(*RELEASES.key, "newest.*")


def upsert_releases(store: Store, releases: ValidationResult) -> list[Change]:
    """Insert new tags and update moved ones. Releases whose tags were deleted are retained."""
    return [
        store.merging(RELEASES, releases.accepted),
        record_rejects(store, releases.rejected),
    ]


def insert_releases(store: Store, releases: ValidationResult) -> DataFrame:
    """Insert and commit releases without overwriting existing ones. Return each release's key and ``outcome``.

    A key conflict fails only that release: it is rejected as a ``duplicate_key``, and the stored
    row is left unchanged.
    """
    existing_keys = store.read(RELEASES).select(
        *RELEASES.key, lit("duplicate_key").alias("outcome")
    )
    outcomes = releases.accepted.join(existing_keys, RELEASES.key, "left").fillna(
        {"outcome": "inserted"}
    )
    validated = validate_rows(
        outcomes,
        "release",
        col("release_name"),
        {"duplicate_key": col("outcome") != "inserted"},
    )
    rejected = releases.rejected.union(validated.rejected)
    store.commit(
        [
            Change("append", RELEASES, validated.accepted),
            record_rejects(store, rejected),
        ]
    )
    return outcomes.select(*RELEASES.key, "outcome")


def upsert_commits(store: Store, commits: ValidationResult) -> list[Change]:
    """Upsert attributed commits, overwriting their commit and release timestamps, and insert missing parent edges.

    Nothing is deleted, so branch tips in old snapshots still resolve to a commit.
    """
    edges = parent_edges(commits.accepted)
    return [
        store.merging(COMMITS, commits.accepted).sized_like(commits.accepted),
        store.inserting(COMMIT_EDGES, edges).sized_like(edges),
        record_rejects(store, commits.rejected),
    ]
