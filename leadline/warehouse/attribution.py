"""Maintain a table that maps each commit to its release, in sync with the release tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from leadline.cluster import materialize
from leadline.functions.ref_names import RELEASE_PATTERN
from leadline.history.attribution import released_commits
from leadline.history.refs import filter_by_repos, distinct_repo_names
from leadline.schemas import COMMIT_KEY, TEXT, TIME, Table
from leadline.sources.store import Change, Store

ATTRIBUTION = Table.declare(
    "attribution",
    key={"repo_name": TEXT, "commit_hash": TEXT},
    required={"release_name": TEXT, "release_ts": TIME},
)


def refresh_attribution(
    store: Store,
    refs: DataFrame,
    commit_log: DataFrame,
    release_pattern: str = RELEASE_PATTERN,
) -> DataFrame:
    """Refresh attribution for the repositories in ``refs``, writing only the changed rows. Return those changes.

    ``change_kind`` is ``released`` (newly in a release), ``withdrawn`` (no longer in any release),
    ``reassigned`` (now in a different release) or ``retimed`` (its release tag has moved).
    """
    repos = distinct_repo_names(refs)
    old = filter_by_repos(store.read(ATTRIBUTION), repos).toDF(
        *COMMIT_KEY, "old_release", "old_release_ts"
    )
    new = released_commits(
        refs, filter_by_repos(commit_log, repos), release_pattern
    ).select(
        *COMMIT_KEY,
        col("root_name").alias("new_release"),
        col("root_ts").alias("new_release_ts")
    )
    change_kind = (
        when(col("old_release").isNull(), "released")
        .when(col("new_release").isNull(), "withdrawn")
        .when(col("old_release") != col("new_release"), "reassigned")
        .when(col("old_release_ts") != col("new_release_ts"), "retimed")
    )
    changes = materialize(
        old.join(new, COMMIT_KEY, "full")
        .select(
            *COMMIT_KEY,
            change_kind.alias("change_kind"),
            *old.columns[2:],
            *new.columns[2:]
        )
        .where(col("change_kind").isNotNull())
    )
    is_withdrawn = col("change_kind") == "withdrawn"
    upserts = (
        changes.where(~is_withdrawn).select(*new.columns).toDF(*ATTRIBUTION.columns)
    )
    store.commit(
        [Change("upsert", ATTRIBUTION, upserts, removed=changes.where(is_withdrawn))]
    )
    return changes
