"""Load commits incrementally, with the same result as a full load at a cost proportional to what has changed.

A load skips input files that were already processed, repositories with unchanged refs and no new commits, and, in the
remaining repositories, any history that the new data cannot affect. The state that tracks this is committed atomically
with the commits, so a failed load marks nothing as processed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from leadline.cluster import materialize
from leadline.functions.ref_names import RELEASE_PATTERN
from leadline.history.claims import (
    LOWEST_CLAIM,
    ON_BRANCH,
    signed_claims,
    with_stored_times,
)
from leadline.history.refs import filter_by_repos, distinct_repo_names
from leadline.operators.joins import join_lookup
from leadline.schemas import COMMIT_LOG, BIGINT, REFS, TEXT, Table
from leadline.sources.manifest import read_unprocessed_rows
from leadline.sources.store import Change, Store
from leadline.warehouse.known_history import (
    KNOWN_COMMITS,
    advance_history,
    unknown_commits,
)
from leadline.warehouse.loading import upsert_commits
from leadline.warehouse.screening import (
    ValidationResult,
    build_commit_checks,
    first_failed_check,
    validate_commits,
)

# Per repository: the inputs of its last load, the number of commits reachable from its roots, and how many of those
# were rejected.
REPO_LOADS = Table.declare(
    "repo_loads",
    key={"repo_name": TEXT},
    required={
        "refs_digest": TEXT,
        "settings": TEXT,
        "reached_commits": BIGINT,
        "rejected_commits": BIGINT,
    },
    optional={"redo_from": BIGINT},
)


class CommitLoadPlan(NamedTuple):
    """A planned load: the names of the traversed repositories (``walked``) and the ``changes`` to commit."""

    walked: DataFrame
    changes: list[Change]


def load_commits(
    store: Store,
    refs: DataFrame,
    commit_log: DataFrame,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Update the commit and edge tables, and return the names of the repositories that have changed.

    ``refs`` must contain complete listings. ``commit_log`` only needs the commits not passed to an earlier load.
    """
    load_plan = plan_commit_load(store, refs, commit_log, release_pattern, zone)
    if load_plan.changes:
        store.commit(load_plan.changes)
    return load_plan.walked


def load_commit_files(
    store: Store,
    refs: DataFrame,
    source: Store,
    logs: tuple[Table, ...] = (COMMIT_LOG,),
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Like ``load_commits``, but read the new and modified files of the ``logs`` tables in ``source``."""
    unprocessed = read_unprocessed_rows(store, source, *logs)
    load_plan = plan_commit_load(store, refs, unprocessed.rows, release_pattern, zone)
    if changes := load_plan.changes + unprocessed.changes:
        store.commit(changes)
    return load_plan.walked


def plan_commit_load(
    store: Store,
    refs: DataFrame,
    commit_log: DataFrame,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> CommitLoadPlan:
    """Plan a load of changed repositories. A different ref set, pattern or zone is a change; duplicate rows are not."""
    store = with_repo_sizes(store)
    new_commits = unknown_commits(store, commit_log)
    changed_repos = _find_changed_repos(
        store, refs, new_commits, f"{zone} {release_pattern}"
    )
    if store.has(KNOWN_COMMITS):
        changed_repos = materialize(changed_repos)
        if changed_repos.isEmpty():
            return CommitLoadPlan(changed_repos.select("repo_name"), [])
    traversed, state_changes = advance_history(
        store, changed_repos, refs, new_commits, release_pattern
    )
    claim_counts = materialize(_count_claims_by_repo(traversed, zone))
    accepted = validate_commits(with_stored_times(traversed, zone)).accepted
    rejected = validate_commits(claim_counts.where("is_rejected AND sign > 0")).rejected
    commit_changes = upsert_commits(
        store.around(traversed), ValidationResult(accepted, rejected)
    )
    loads = _update_load_counts(changed_repos, claim_counts)
    return CommitLoadPlan(
        changed_repos.select("repo_name"),
        [*commit_changes, *state_changes, Change("upsert", REPO_LOADS, loads)],
    )


def with_repo_sizes(store: Store) -> Store:
    """Return a view with repository sizes, so new data in other repositories does not widen scans of the largest."""
    return store.sized_by(REPO_LOADS, "reached_commits")


def reopen_unreleased(store: Store, repos: DataFrame) -> list[Change]:
    """Make the next load reprocess the unreleased commits of ``repos``, because some of them are no longer stored."""
    loads = filter_by_repos(store.read(REPO_LOADS), repos).withColumn(
        "redo_from", lit(ON_BRANCH)
    )
    return [Change("upsert", REPO_LOADS, loads)] if store.has(REPO_LOADS) else []


def merge_ref_listings(refs: DataFrame, new_listings: DataFrame) -> DataFrame:
    """Merge a new scan into ``refs``, replacing all refs of each repository in ``new_listings``."""
    return join_lookup(
        refs, distinct_repo_names(new_listings), ["repo_name"], "left_anti"
    ).unionByName(new_listings)


def _find_changed_repos(
    store: Store, refs: DataFrame, new_commits: DataFrame, settings: str
) -> DataFrame:
    """Return the repositories to reload. Refs are compared by a 128-bit digest: the XOR of the distinct row hashes."""
    hash_columns = ["high", "low"]
    ref_json = to_json(struct(*REFS.columns))
    ref_hashes = refs.select(
        "repo_name",
        *[xxhash64(lit(name), ref_json).alias(name) for name in hash_columns],
    )
    new_commit_flags = new_commits.select("repo_name", lit(True).alias("has_grown"))
    digest = concat_ws(":", *[F.hex(bit_xor(name)) for name in hash_columns])
    is_unchanged = (
        (col("digest") == col("refs_digest"))
        & isnull("redo_from")
        & isnull("has_grown")
    )
    return (
        ref_hashes.unionByName(new_commit_flags, allowMissingColumns=True)
        .distinct()
        .groupBy("repo_name")
        .agg(digest.alias("digest"), F.max("has_grown").alias("has_grown"))
        .join(store.read(REPO_LOADS), "repo_name", "left")
        .withColumn(
            "redo_from",
            when(col("settings") != settings, LOWEST_CLAIM).otherwise(col("redo_from")),
        )
        .where(~is_unchanged.eqNullSafe(True))
        .withColumns({"refs_digest": col("digest"), "settings": lit(settings)})
        .select(*REPO_LOADS.columns)
    )


def _count_claims_by_repo(traversed: DataFrame, zone: str) -> DataFrame:
    """Count ``signed_claims`` per repository. Rejected commits keep their own rows so they can be logged as rejects."""
    claims = with_stored_times(signed_claims(traversed), zone)
    flagged = claims.withColumn(
        "is_rejected", first_failed_check(build_commit_checks(claims)).isNotNull()
    )
    detail_columns = ["commit_hash", "commit_timestamp", "release_timestamp"]
    reject_details = [
        when(col("is_rejected"), col(name)).alias(name) for name in detail_columns
    ]
    return flagged.groupBy("repo_name", "sign", "is_rejected", *reject_details).count()


def _update_load_counts(loads: DataFrame, claim_counts: DataFrame) -> DataFrame:
    """Apply the traversal's deltas to the stored counts. Fully reprocessed repositories are recounted from zero."""
    sign = col("sign")
    metric_filters = {
        "reached_commits": lit(True),
        "rejected_commits": col("is_rejected"),
    }
    sign_filters = {"now": sign > 0, "before": sign < 0}
    metric_sums = [
        struct(
            *[
                F.sum(when(metric_filter & sign_filter, col("count"))).alias(field)
                for field, sign_filter in sign_filters.items()
            ]
        )
        for metric_filter in metric_filters.values()
    ]
    by_repo = claim_counts.groupBy("repo_name").agg(
        array(*metric_sums).alias("tallies")
    )

    def updated_count(index: int, name: str) -> Column:
        current, previous = (
            coalesce(col("tallies")[index][field], lit(0)) for field in sign_filters
        )
        return current + when(col("redo_from") == LOWEST_CLAIM, 0).otherwise(
            coalesce(name, lit(0)) - previous
        )

    counts = {
        name: updated_count(index, name) for index, name in enumerate(metric_filters)
    }
    return REPO_LOADS.conform(
        loads.join(by_repo, "repo_name", "left").withColumns(
            counts | {"redo_from": lit(None)}
        )
    )
