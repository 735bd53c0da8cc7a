"""Publish the five delivery reports as plain Parquet directories that any tool can read."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, format_string, lit, max_by

from leadline.cluster import materialize, run_concurrently
from leadline.functions.measures import truncated_mean, integer_divide
from leadline.functions.times import utc_now
from leadline.history.refs import filter_by_repos
from leadline.reports import delivery
from leadline.schemas import (
    COMMITS,
    DATE,
    BIGINT,
    REPOS,
    SNAPSHOT_KEY,
    SNAPSHOTS,
    TEXT,
    Table,
)
from leadline.sources.files import SharedPath
from leadline.sources.store import Store
from leadline.warehouse.export import ExportOptions, export_mirrors
from leadline.warehouse.totals import (
    MONTHLY_TOTALS,
    TIP_TOTALS,
    fresh_totals,
    refresh_totals,
)

# Output subdirectories for previous report versions and for the aggregates behind the latest version.
ARCHIVE_DIR = "_earlier"
TOTALS_DIR = "_totals"

ACTIVE_BRANCHES = Table.declare(
    "active_branches",
    key={"repo_name": TEXT, "snapshot_id": BIGINT},
    required={"active_branch_count": BIGINT},
)
INACTIVE_BRANCHES = Table.declare(
    "inactive_branches",
    key={"repo_name": TEXT, "snapshot_id": BIGINT},
    required={"inactive_branch_count": BIGINT},
)
UNRELEASED_COMMITS = Table.declare(
    "unreleased_commits",
    key={"repo_name": TEXT},
    required={"unreleased_commit_count": BIGINT},
)
LEAD_TIME_BY_MONTH = Table.declare(
    "lead_time_by_month",
    key={"repo_name": TEXT, "month": BIGINT},
    required={"commit_count": BIGINT, "average_lead_time": BIGINT},
)
RELEASED_COMMITS = Table.declare(
    "released_commits",
    key={"repo_name": TEXT, "month_start": DATE},
    required={"month_label": TEXT, "commit_count": BIGINT},
)


def publish_reports(
    warehouse: Store,
    output_dir: str,
    as_of: date | None = None,
    keep_totals: bool = False,
) -> None:
    """Write the reports for all registered repositories to ``output_dir/<report>``, replacing the previous version.

    All five reports derive from two aggregate tables. With ``keep_totals`` these are persisted too, so the next run
    reads only the changed commit and branch rows. Reports are staged and moved into place only after all have been
    written. The previous version is archived under ``ARCHIVE_DIR``.
    """
    spark = warehouse.spark
    root = SharedPath(warehouse.spark, output_dir)
    if keep_totals:
        totals = refresh_totals(warehouse, Store(spark, str(root / TOTALS_DIR)))
    else:
        totals = fresh_totals(warehouse)
        totals = dict(
            zip(totals, run_concurrently(spark, materialize, totals.values()))
        )
    with root.temporary_folder() as staging:
        reports = {
            table: table.conform(df)
            for table, df in _build_reports(warehouse, totals, as_of).items()
        }
        run_concurrently(
            spark,
            lambda table: reports[table].write.parquet(str(staging / table.name)),
            list(reports),
        )
        archive_path = (
            (root / ARCHIVE_DIR).new_folder(f"{utc_now():%Y%m%dT%H%M%S}").path
        )
        for table in reports:
            if (root / table.name).exists():
                archive_path.make_folder()
                (root / table.name).move_to(archive_path / table.name)
            (staging / table.name).move_to(root / table.name)


def read_report(spark: SparkSession, output_dir: str, report: Table) -> DataFrame:
    return spark.read.schema(report.schema).parquet(f"{output_dir}/{report.name}")


def export_and_publish_reports(
    warehouse: Store,
    output_dir: str,
    manifest: DataFrame,
    mirror_root: str = "",
    run_time: datetime | None = None,
    options: ExportOptions = ExportOptions(),
) -> None:
    """Run the end-to-end pipeline: export the mirrors to the warehouse, then publish its reports."""
    SharedPath(warehouse.spark, output_dir).make_folder()
    run_time = run_time or utc_now()
    export_mirrors(warehouse, manifest, mirror_root, run_time, options)
    publish_reports(warehouse, output_dir, run_time.date(), keep_totals=True)


def read_published_measures(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published reports in long format, with one ``amount`` per repository, ``measure`` and ``period``.

    Branch counts come from the latest snapshot.
    """
    unreleased, by_month, released = (
        read_report(spark, output_dir, report)
        for report in (UNRELEASED_COMMITS, LEAD_TIME_BY_MONTH, RELEASED_COMMITS)
    )

    def read_latest_counts(table: Table) -> DataFrame:
        count = max_by(*table.values, "snapshot_id").alias("branches")
        latest = read_report(spark, output_dir, table).groupBy("repo_name").agg(count)
        return unreleased.join(latest, "repo_name", "left").fillna(0)

    current = lit("current")
    month = format_string("%02d", "month")
    measures = {
        "active_branches": (read_latest_counts(ACTIVE_BRANCHES), current, "branches"),
        "inactive_branches": (
            read_latest_counts(INACTIVE_BRANCHES),
            current,
            "branches",
        ),
        "unreleased_commits": (unreleased, current, "unreleased_commit_count"),
        "month_commits": (by_month, month, "commit_count"),
        "month_lead_time": (by_month, month, "average_lead_time"),
        "released_commits": (
            released,
            date_format("month_start", "yyyy-MM"),
            "commit_count",
        ),
    }
    long_form = [
        df.select(
            "repo_name",
            lit(name).alias("measure"),
            period.alias("period"),
            col(amount).alias("amount"),
        )
        for name, (df, period, amount) in measures.items()
    ]
    return reduce(DataFrame.union, long_form)


def summarize_reports(warehouse: Store, output_dir: str) -> DataFrame:
    """Summarize the published reports in one row per repository; ``recent_commits`` covers the trailing year.

    The overall lead time is computed from the commits because truncated monthly means cannot be re-aggregated.
    """
    current_measures = ["active_branches", "inactive_branches", "unreleased_commits"]
    measures = read_published_measures(warehouse.spark, output_dir)
    pivoted = measures.groupBy("repo_name").pivot(
        "measure", [*current_measures, "released_commits"]
    )
    overall = (
        delivery.commit_lead_time(warehouse.read(COMMITS))
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("released_commits"),
            truncated_mean(col("lead_days")).alias("average_lead_time"),
        )
    )
    return (
        pivoted.sum("amount")
        .withColumnRenamed("released_commits", "recent_commits")
        .join(overall, "repo_name", "left")
        .fillna(0, ["released_commits"])
        .select(
            "repo_name",
            *current_measures,
            "released_commits",
            "recent_commits",
            "average_lead_time",
        )
    )


def _build_reports(
    warehouse: Store, totals: dict[Table, DataFrame], as_of: date | None
) -> dict[Table, DataFrame]:
    repos, snapshots = warehouse.read_all(REPOS, SNAPSHOTS)
    branch_counts = (
        filter_by_repos(snapshots, repos)
        .join(totals[TIP_TOTALS], SNAPSHOT_KEY, "left")
        .fillna(0)
    )
    released, unreleased = (
        totals[MONTHLY_TOTALS].where(col("is_released") == state)
        for state in (True, False)
    )
    unreleased = unreleased.withColumnRenamed("commit_count", "unreleased_commit_count")
    by_month = released.join(repos, "repo_name").groupBy(
        "repo_name", F.month("month_start").alias("month")
    )
    count = F.sum("commit_count")
    mean = integer_divide(F.sum("lead_days"), count)
    return {
        ACTIVE_BRANCHES: branch_counts,
        INACTIVE_BRANCHES: branch_counts,
        UNRELEASED_COMMITS: repos.join(unreleased, "repo_name", "left").fillna(0),
        LEAD_TIME_BY_MONTH: by_month.agg(
            count.alias("commit_count"), mean.alias("average_lead_time")
        ),
        RELEASED_COMMITS: delivery.month_spine(repos, as_of)
        .join(released, RELEASED_COMMITS.key, "left")
        .fillna(0),
    }
