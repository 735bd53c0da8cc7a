"""Release reports. Window functions run over daily aggregates, whose size is bounded by the date range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    lit,
    make_dt_interval,
    max_by,
    regexp_extract,
    struct,
    when,
    year,
)

from leadline.functions.ref_names import (
    is_release,
    extract_package,
    extract_version,
    version_sort_key,
)
from leadline.functions.times import to_day, calendar_days_between
from leadline.history.refs import filter_by_repos
from leadline.reports.delivery import commit_lead_time
from leadline.schemas import COMMIT_KEY, RELEASES

# Matches a name ending in major.minor.patch and captures everything except the patch number.
RELEASE_LINE_PATTERN = r"(?s)\A(.*@[0-9]+\.[0-9]+)\.[0-9]+\z"


def release_cadence(releases: DataFrame) -> DataFrame:
    """Compute release frequency per repository and year. Tags on the same day count as one delivery."""
    previous_day = lag("day").over(Window.partitionBy("repo_name").orderBy("day"))
    return (
        releases.groupBy("repo_name", to_day("release_timestamp").alias("day"))
        .count()
        .withColumn("gap", calendar_days_between(previous_day, "day"))
        .groupBy("repo_name", year("day").alias("release_year"))
        .agg(
            F.sum("count").alias("release_count"),
            count("*").alias("release_days"),
            avg("gap").alias("mean_gap_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def release_batch_size(
    commits: DataFrame, edges: DataFrame, releases: DataFrame
) -> DataFrame:
    """Compute commit, merge and tag counts and the longest lead time per repository and release timestamp."""
    delivery_key = ["repo_name", "release_timestamp"]
    parent_counts = (
        edges.distinct()
        .groupBy("repo_name", col("commit_child_hash").alias("commit_hash"))
        .count()
    )
    tags = releases.groupBy(*delivery_key).agg(
        count("*").alias("tag_count"), F.min("release_name").alias("release_name")
    )
    return (
        commit_lead_time(commits)
        .join(parent_counts.where(col("count") > 1), COMMIT_KEY, "left")
        .groupBy(*delivery_key)
        .agg(
            count("*").alias("commit_count"),
            count("count").alias("merge_commits"),
            F.max("lead_days").alias("longest_lead_days"),
        )
        .join(tags, delivery_key, "left")
        .fillna(0, ["tag_count"])
    )


def patch_release_rate(releases: DataFrame, within_days: int = 14) -> DataFrame:
    """Compute the fraction of releases followed within ``within_days`` by another of the same major.minor version.

    Releases before a day's last timestamp are always followed on the same day, so only the last ones
    need to be compared with the next release day.
    """
    release_line_key = ["repo_name", "line"]
    daily_releases = (
        releases.withColumn(
            "line", regexp_extract("release_name", RELEASE_LINE_PATTERN, 1)
        )
        .where(col("line") != "")
        .groupBy(*release_line_key, "release_timestamp")
        .count()
        .groupBy(*release_line_key, to_day("release_timestamp").alias("day"))
        .agg(
            F.sum("count").alias("releases"),
            F.min("release_timestamp").alias("first_time"),
            F.max("release_timestamp").alias("last_time"),
            max_by("count", "release_timestamp").alias("last_releases"),
        )
    )
    next_release_time = lead("first_time").over(
        Window.partitionBy(*release_line_key).orderBy("day")
    )
    is_patched = next_release_time <= col("last_time") + make_dt_interval(
        lit(within_days)
    )
    return (
        daily_releases.withColumn(
            "patched",
            col("releases") - when(is_patched, 0).otherwise(col("last_releases")),
        )
        .groupBy("repo_name", year("day").alias("release_year"))
        .agg(
            F.sum("releases").alias("release_count"),
            F.sum("patched").alias("patched_count"),
        )
        .withColumn("patch_rate", col("patched_count") / col("release_count"))
    )


def package_latest_release(releases: DataFrame) -> DataFrame:
    """Return each package's highest and most recently released versions, which differ after a backport."""
    version = struct(
        version_sort_key(extract_version("release_name")),
        extract_version("release_name").alias("text"),
    )
    return (
        releases.where(is_release("release_name"))
        .withColumn("version", version)
        .groupBy("repo_name", extract_package("release_name").alias("package"))
        .agg(
            count("*").alias("release_count"),
            F.min("release_timestamp").alias("first_release"),
            F.max("release_timestamp").alias("last_release"),
            F.max("version")["text"].alias("highest_version"),
            F.max(struct("release_timestamp", "version"))["version"]["text"].alias(
                "latest_version"
            ),
        )
    )


def release_tag_drift(releases: DataFrame, refs: DataFrame) -> DataFrame:
    """Find stored releases whose tags have been deleted, moved or recreated, for the repositories in ``refs``."""
    current_refs = refs.select(
        "repo_name",
        col("ref_name").alias("release_name"),
        "object_id",
        col("commit_hash").alias("current_commit"),
    )
    drift = (
        when(col("object_id").isNull(), "deleted")
        .when(~col("current_commit").eqNullSafe(col("commit_hash")), "moved")
        .when(col("object_id") != col("ref_object_id"), "recreated")
    )
    return (
        filter_by_repos(releases, refs.select("repo_name").distinct())
        .join(current_refs.distinct(), RELEASES.key, "left")
        .select(
            *RELEASES.key,
            drift.alias("drift"),
            "release_timestamp",
            col("commit_hash").alias("stored_commit"),
            "current_commit",
        )
        .where(col("drift").isNotNull())
    )
