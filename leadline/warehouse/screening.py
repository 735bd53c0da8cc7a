"""Validate rows before loading them into the warehouse. Invalid rows are quarantined and never fail a run."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, length, lit, when

from leadline.cluster import materialize
from leadline.functions.ref_names import RELEASE_PATTERN, is_branch, is_release
from leadline.functions.times import is_storable_time, to_warehouse_time
from leadline.history.refs import with_commit_time
from leadline.schemas import MAX_TEXT_LENGTH


class ValidationResult(NamedTuple):
    """The valid rows, and the invalid rows in the schema of the rejects table."""

    accepted: DataFrame
    rejected: DataFrame


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first failed check, or null if all pass. A check fails when its condition is true."""
    return coalesce(*[when(condition, name) for name, condition in checks.items()])


def validate_rows(
    df: DataFrame, item_kind: str, item_name: Column, checks: dict[str, Column]
) -> ValidationResult:
    """Split ``df`` into accepted and rejected rows, using the first failed check as the rejection reason."""
    reason = first_failed_check(checks)
    rejected = df.where(reason.isNotNull()).select(
        "repo_name",
        lit(item_kind).alias("item_kind"),
        item_name.alias("item_name"),
        reason.alias("reason"),
    )
    return ValidationResult(df.where(reason.isNull()), rejected.distinct())


def is_too_long(*columns: str) -> Column:
    return greatest(lit(0), *map(length, columns)) > MAX_TEXT_LENGTH


def is_time_out_of_range(*columns: str) -> Column:
    """Return whether any non-null timestamp is outside the supported range."""
    return greatest(
        lit(False), lit(False), *[~is_storable_time(col(column)) for column in columns]
    )


def validate_repos(repos: DataFrame) -> ValidationResult:
    repos = repos.select("repo_name").distinct()
    return validate_rows(
        repos, "repo", col("repo_name"), {"name_too_long": is_too_long("repo_name")}
    )


def validate_branches(refs: DataFrame, **extra_checks: Column) -> ValidationResult:
    """Validate the branches in ``refs``, renaming ``ref_name`` to ``branch_name``. A tip need not be a known commit."""
    branches = (
        refs.where(is_branch())
        .drop("object_id")
        .withColumnRenamed("ref_name", "branch_name")
        .distinct()
    )
    checks = {
        "name_too_long": is_too_long("repo_name", "branch_name"),
        "no_commit": col("commit_hash").isNull(),
    }
    return validate_rows(branches, "branch", col("branch_name"), checks | extra_checks)


def validate_releases(
    refs: DataFrame,
    commit_log: DataFrame,
    release_pattern: str = RELEASE_PATTERN,
    time_zone: str = "UTC",
) -> ValidationResult:
    """Validate the release tags in ``refs``. Accepted rows include the columns of the releases table."""
    releases = materialize(
        with_commit_time(refs.where(is_release(pattern=release_pattern)), commit_log)
        .withColumnsRenamed({"ref_name": "release_name", "object_id": "ref_object_id"})
        .withColumn("release_timestamp", to_warehouse_time("author_ts", time_zone))
    )
    checks = {
        "name_too_long": is_too_long("repo_name", "release_name"),
        "no_commit": col("commit_hash").isNull(),
        "unknown_commit": ~col("commit_known"),
        "undated": col("author_ts").isNull(),
        "time_out_of_range": is_time_out_of_range("release_timestamp"),
    }
    return validate_rows(releases, "release", col("release_name"), checks)


def build_commit_checks(commits: DataFrame) -> dict[str, Column]:
    """Build the commit checks. Requires ``commit_timestamp``; ``release_timestamp`` is also checked if present."""
    timestamp_columns = [
        column
        for column in ("commit_timestamp", "release_timestamp")
        if column in commits.columns
    ]
    return {
        "name_too_long": is_too_long("repo_name", "commit_hash"),
        "undated": col("commit_timestamp").isNull(),
        "time_out_of_range": is_time_out_of_range(*timestamp_columns),
    }


def validate_commits(commits: DataFrame) -> ValidationResult:
    return validate_rows(
        commits, "commit", col("commit_hash"), build_commit_checks(commits)
    )


def find_invalid_items(
    refs: DataFrame,
    commit_log: DataFrame,
    release_pattern: str = RELEASE_PATTERN,
    time_zone: str = "UTC",
) -> DataFrame:
    """Return every commit, branch and release in a scan that fails validation, regardless of reachability."""
    commits = validate_commits(
        commit_log.withColumn(
            "commit_timestamp", to_warehouse_time("author_ts", time_zone)
        )
    )
    releases = validate_releases(refs, commit_log, release_pattern, time_zone)
    return commits.rejected.union(validate_branches(refs).rejected).union(
        releases.rejected
    )
