"""Streaming jobs that consume ref listings. Their output is unaffected by duplicates, batching or arrival order.

For jobs that also take ``history``, each micro-batch reads only its own repositories from that store's ``commit_log``,
provided the files are partitioned or sorted by repository. Files written by a store always are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from leadline.cluster import materialize
from leadline.functions.ref_names import (
    RELEASE_PATTERN,
    is_branch,
    is_release,
    ref_kind,
)
from leadline.history.attribution import filter_dated_commits
from leadline.history.refs import with_commit_time
from leadline.history.walks import propagate_commit_labels
from leadline.operators.joins import join_lookup
from leadline.operators.ordering import with_previous
from leadline.schemas import (
    BRANCHES,
    COMMIT_KEY,
    COMMIT_LOG,
    LISTING_KEY,
    BIGINT,
    RELEASES,
    SNAPSHOTS,
    TEXT,
    TIME,
    Table,
)
from leadline.sources.store import Change, Store
from leadline.streaming.sink import maintain
from leadline.warehouse import loading
from leadline.warehouse.screening import validate_releases, validate_repos, is_too_long

# Maps each listing to its snapshot, since the snapshot timestamp is too coarse to use as a join key.
LISTINGS = Table.declare(
    "listings",
    key={"repo_name": TEXT, "scanned_at": TIME},
    required={"snapshot_id": BIGINT},
)
RELEASES_SEEN = Table.declare(
    "releases_seen",
    key={"repo_name": TEXT, "release_name": TEXT},
    required={"last_seen": TIME},
)
REF_OBSERVATIONS = Table.declare(
    "ref_sightings",
    key={"repo_name": TEXT, "ref_name": TEXT, "scanned_at": TIME},
    required={"commit_hash": TEXT},
)
REF_MOVES = Table.declare(
    "ref_moves",
    key={"repo_name": TEXT, "ref_name": TEXT, "scanned_at": TIME},
    required={
        "ref_kind": TEXT,
        "previous_scanned_at": TIME,
        "old_commit": TEXT,
        "new_commit": TEXT,
    },
)
FIRST_RELEASES = Table.declare(
    "first_releases",
    key={"repo_name": TEXT, "commit_hash": TEXT},
    required={"first_seen": TIME, "release_name": TEXT, "release_ts": TIME},
)


def export_snapshots(
    store: Store, ref_scans: DataFrame, zone: str = "UTC", interval: str | None = None
) -> StreamingQuery:
    """Create exactly one snapshot per listing. Late-arriving rows are added to the existing snapshot."""

    def plan_batch(batch: DataFrame, view: Store) -> list[Change]:
        incoming = (
            batch.where(~is_too_long("repo_name")).select(*LISTING_KEY).distinct()
        )
        existing = view.read(LISTINGS)
        new_snapshots = loading.assign_snapshot_ids(
            view, incoming.join(existing, LISTING_KEY, "left_anti"), zone
        )
        snapshots = LISTINGS.conform(new_snapshots).union(
            existing.join(incoming, LISTING_KEY, "left_semi")
        )
        branches = loading.build_branch_rows(batch, snapshots)
        return [
            *loading.register_repos(view, validate_repos(batch)),
            Change("append", LISTINGS, new_snapshots),
            Change("append", SNAPSHOTS, new_snapshots),
            view.inserting(BRANCHES, branches.accepted),
            loading.record_rejects(view, branches.rejected),
        ]

    return maintain(store, "snapshot_export", ref_scans, plan_batch, interval)


def upsert_releases(
    store: Store,
    ref_scans: DataFrame,
    history: Store,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest valid observation of each release tag. A late listing never overwrites a newer one."""

    def plan_batch(batch: DataFrame, view: Store) -> list[Change]:
        validated = validate_releases(
            batch, history.within(view.scope).read(COMMIT_LOG), release_pattern, zone
        )
        updates = (
            loading.get_latest_releases(validated.accepted)
            .join(view.read(RELEASES_SEEN), RELEASES.key, "left")
            .where(col("last_seen").isNull() | (col("last_seen") < col("scanned_at")))
            .withColumn("last_seen", col("scanned_at"))
        )
        return [
            view.merging(RELEASES, updates),
            Change("upsert", RELEASES_SEEN, updates),
            loading.record_rejects(view, validated.rejected),
        ]

    return maintain(
        store,
        "release_upsert",
        ref_scans.where(is_release(pattern=release_pattern)),
        plan_batch,
        interval,
    )


def read_release_catalog(store: Store) -> DataFrame:
    """Return the releases with ``last_seen``, which is null if the stream has had no valid row for the release."""
    return store.read(RELEASES).join(store.read(RELEASES_SEEN), RELEASES.key, "left")


def log_ref_moves(
    store: Store,
    ref_scans: DataFrame,
    release_pattern: str = RELEASE_PATTERN,
    interval: str | None = None,
) -> StreamingQuery:
    """Log branches and release tags whose commit has changed since their previous observation.

    A late observation can add, change or invalidate a move, so each repository's moves are recomputed from its
    earliest listing in the batch onward. Of the older observations, only the latest one per ref is needed.
    """

    def plan_batch(batch: DataFrame, view: Store) -> list[Change]:
        cutoffs = materialize(
            batch.groupBy("repo_name").agg(F.min("scanned_at").alias("since"))
        )
        needs_recompute = col("scanned_at") >= col("since")
        observations = (
            join_lookup(
                batch.union(view.read(REF_OBSERVATIONS)), cutoffs, ["repo_name"]
            )
            .groupBy("repo_name", "ref_name", when(needs_recompute, col("scanned_at")))
            .agg(F.max(struct("scanned_at", "commit_hash")).alias("last"))
            .select("repo_name", "ref_name", "last.*")
        )
        lag_columns = {"previous_scanned_at": "scanned_at", "old_commit": "commit_hash"}
        moves = materialize(
            with_previous(
                observations, ["repo_name", "ref_name"], ["scanned_at"], lag_columns
            )
            .where(col("old_commit") != col("commit_hash"))
            .withColumns(
                {
                    "new_commit": col("commit_hash"),
                    "ref_kind": ref_kind(pattern=release_pattern),
                }
            )
        )
        stored_moves = (
            join_lookup(view.read(REF_MOVES), cutoffs, ["repo_name"])
            .where(needs_recompute)
            .drop("since")
        )
        return [
            view.inserting(REF_OBSERVATIONS, batch.distinct()),
            Change.between(REF_MOVES, stored_moves, moves),
        ]

    tracked = ref_scans.where(
        (is_branch() | is_release(pattern=release_pattern))
        & col("commit_hash").isNotNull()
    )
    return maintain(
        store, "ref_moves", REF_OBSERVATIONS.conform(tracked), plan_batch, interval
    )


def attribute_first_releases(
    store: Store,
    ref_scans: DataFrame,
    history: Store,
    release_pattern: str = RELEASE_PATTERN,
    interval: str | None = None,
) -> StreamingQuery:
    """Record, for each commit with a timestamp, the earliest observation of a release that contains it.

    A release label that is no earlier than the one stored for a commit cannot be earlier for any of its ancestors.
    Observations of old tags are therefore pruned at the tagged commit, and the rest traverse only the commits whose
    attribution could still change. When listings arrive in order, those are the unreleased commits.
    """
    release_label = struct("first_seen", "release_ts", "release_name")

    def precedes_stored(column: str) -> Column:
        return col(column).isNotNull() & (
            col("stored").isNull() | (col(column) < col("stored"))
        )

    def plan_batch(batch: DataFrame, view: Store) -> list[Change]:
        commit_log = history.within(view.scope).read(COMMIT_LOG)
        stored_labels = view.read(FIRST_RELEASES).select(
            *COMMIT_KEY, release_label.alias("stored")
        )
        new_labels = materialize(
            filter_dated_commits(with_commit_time(batch, commit_log))
            .withColumnsRenamed(
                {
                    "scanned_at": "first_seen",
                    "author_ts": "release_ts",
                    "ref_name": "release_name",
                }
            )
            .groupBy(*COMMIT_KEY)
            .agg(F.min(release_label).alias("label"))
            .join(stored_labels, COMMIT_KEY, "left")
            .where(precedes_stored("label"))
        )
        earliest = new_labels.groupBy("repo_name").agg(F.min("label").alias("earliest"))
        candidates = join_lookup(commit_log, earliest, ["repo_name"]).join(
            stored_labels, COMMIT_KEY, "left"
        )
        candidates = materialize(
            candidates.where(precedes_stored("earliest")).drop("earliest")
        )
        seeds = new_labels.unionByName(
            candidates.select(*COMMIT_KEY, "stored").dropna(), allowMissingColumns=True
        )
        updates = filter_dated_commits(
            propagate_commit_labels(candidates, seeds)
        ).where(precedes_stored("label"))
        return [
            Change("upsert", FIRST_RELEASES, updates.select(*COMMIT_KEY, "label.*"))
        ]

    return maintain(
        store,
        "release_attribution",
        ref_scans.where(is_release(pattern=release_pattern)),
        plan_batch,
        interval,
    )
