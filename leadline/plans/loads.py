"""Dry runs of the write jobs. Each returns the job's results, read back from its output tables."""

from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    concat,
    count,
    count_if,
    length,
    lit,
    size,
    when,
)

from leadline.cluster import materialize, new_scratch_path
from leadline.functions.measures import lead_days
from leadline.functions.ref_names import RELEASE_PATTERN
from leadline.history.refs import filter_by_repos
from leadline.operators.joins import join_lookup
from leadline.operators.merging import with_merge_outcome
from leadline.plans.common import (
    AS_OF,
    RUN_TIME,
    copy_store,
    create_empty_store,
    trial_database,
)
from leadline.schemas import (
    BRANCHES,
    COMMIT_EDGES,
    COMMIT_KEY,
    COMMIT_LOG,
    COMMITS,
    MIRRORS,
    REF_SCANS,
    REFS,
    REJECTS,
    RELEASES,
    REPO_CHANGES,
    REPOS,
    RESCAN_COMMITS,
    RESCAN_REFS,
    SNAPSHOT_KEY,
    SNAPSHOTS,
    TEXT,
    TIME,
    WAREHOUSE_TABLES,
    Table,
)
from leadline.sources.store import Store
from leadline.sources.tables import read_table, read_tables
from leadline.warehouse import (
    audit,
    export,
    incremental,
    loading,
    maintenance,
    publishing,
    retention,
    run_log,
    screening,
    setup,
)
from leadline.warehouse.database import (
    copy_to_database,
    merge_releases_into_database,
    prepare_database,
)


def warehouse_init(
    spark: SparkSession, folder: str, first_repo: str = "first-repo"
) -> DataFrame:
    """Reset a warehouse and describe the resulting tables."""
    store = copy_store(spark, folder, *WAREHOUSE_TABLES)
    setup.reset_warehouse(store, first_repo)
    return setup.describe_tables(store)


def repo_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Register the repositories found in the mirrors and refs tables, and flag the new ones."""
    store = copy_store(spark, folder, REPOS)
    mirrors, refs, before = read_tables(spark, folder, MIRRORS, REFS, REPOS)
    repo_names = mirrors.select("repo_name").union(refs.select("repo_name"))
    store.commit(loading.register_repos(store, screening.validate_repos(repo_names)))
    return _flag_new_repos(store, before)


def snapshot_create(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Snapshot each registered repository in the refs, and return the new snapshots with their assigned IDs."""
    store = copy_store(spark, folder, REPOS, SNAPSHOTS, BRANCHES)
    new_snapshots = loading.snapshot_branches(
        store, read_table(spark, folder, REFS), run_time
    )
    return store.read(SNAPSHOTS).join(new_snapshots, SNAPSHOT_KEY, "left_semi")


def branch_snapshot_append(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME - timedelta(seconds=15),
) -> DataFrame:
    """Snapshot each registered repository in the refs, and return the appended branch rows."""
    store = copy_store(spark, folder, REPOS, SNAPSHOTS, BRANCHES)
    new_snapshots = loading.snapshot_branches(
        store, read_table(spark, folder, REFS), run_time
    )
    appended = join_lookup(store.read(BRANCHES), new_snapshots, SNAPSHOT_KEY)
    return appended.select(
        "repo_name", "branch_name", "commit_hash", "snapshot_id", "snapshot_timestamp"
    )


def release_upsert(
    spark: SparkSession,
    folder: str,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Upsert the current release tags into the releases table, and return every row with its merge outcome."""
    store = copy_store(spark, folder, RELEASES)
    before = store.read(RELEASES)
    incoming = screening.validate_releases(
        *read_tables(spark, folder, REFS, COMMIT_LOG), release_pattern, zone
    )
    store.commit(loading.upsert_releases(store, incoming))
    incoming_keys = incoming.accepted.select(
        *RELEASES.key, lit(True).alias("is_offered")
    )
    return (
        with_merge_outcome(store.read(RELEASES), before, RELEASES.key)
        .join(incoming_keys, RELEASES.key, "left")
        .select(
            *RELEASES.columns,
            when(col("is_offered"), col("outcome")).otherwise("kept").alias("outcome")
        )
    )


def release_insert(
    spark: SparkSession,
    folder: str,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Insert the current release tags, rejecting duplicate keys, and return each tag's outcome and stored row."""
    store = copy_store(spark, folder, RELEASES)
    incoming = screening.validate_releases(
        *read_tables(spark, folder, REFS, COMMIT_LOG), release_pattern, zone
    )
    outcomes = loading.insert_releases(store, incoming)
    return outcomes.join(store.read(RELEASES).drop("ref_object_id"), RELEASES.key)


def commit_load(
    spark: SparkSession,
    folder: str,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Load the history into the commit and edge tables, and return every commit with its merge outcome."""
    store = copy_store(spark, folder, COMMITS, COMMIT_EDGES)
    before = store.read(COMMITS)
    incremental.load_commits(
        store, *read_tables(spark, folder, REFS, COMMIT_LOG), release_pattern, zone
    )
    return _get_commit_load_outcomes(store, before)


def incremental_commit_load(
    spark: SparkSession,
    folder: str,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Load the history, then load the next scan incrementally, and return each commit's outcome in the second load."""
    store = create_empty_store(spark)
    source, (refs, rescan_refs) = Store(spark, folder), read_tables(
        spark, folder, REFS, RESCAN_REFS
    )
    incremental.load_commit_files(
        store, refs, source, (COMMIT_LOG,), release_pattern, zone
    )
    before = store.read(COMMITS)
    refs = incremental.merge_ref_listings(refs, rescan_refs)
    changed_repos = incremental.load_commit_files(
        store, refs, source, (COMMIT_LOG, RESCAN_COMMITS), release_pattern, zone
    )
    commits = _get_commit_load_outcomes(store, filter_by_repos(before, changed_repos))
    commits = join_lookup(
        commits,
        changed_repos.withColumn("was_walked", lit(True)),
        ["repo_name"],
        "left",
    )
    outcome = when(col("was_walked"), col("outcome")).otherwise("skipped")
    return commits.withColumn("outcome", outcome).drop("was_walked")


def load_rejects(
    spark: SparkSession,
    folder: str,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Quarantine the items in the scanned history that fail warehouse validation, and return them."""
    store = create_empty_store(spark)
    rejects = screening.find_invalid_items(
        *read_tables(spark, folder, REFS, COMMIT_LOG), release_pattern, zone
    )
    store.commit([loading.record_rejects(store, rejects)])
    return store.read(REJECTS)


def snapshot_export(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Export refs into a populated warehouse without loading commits, and return a summary per repository."""
    store = copy_store(spark, folder, REPOS, SNAPSHOTS, BRANCHES, RELEASES)
    refs, commit_log, before = read_tables(spark, folder, REFS, COMMIT_LOG, REPOS)
    options = export.ExportOptions(release_pattern, zone, load_commits=False)
    new_snapshots = export.export_history(store, refs, commit_log, run_time, options)
    return _join_repo_details(
        _flag_new_repos(store, before),
        new_snapshots.select("repo_name", col("snapshot_id").alias("new_snapshot_id")),
        _aggregate_per_repo(store, SNAPSHOTS, "snapshot_rows"),
        _aggregate_per_repo(store, BRANCHES, "branch_rows"),
        _aggregate_per_repo(
            store, RELEASES, "release_rows", latest_release=F.max("release_timestamp")
        ),
    ).fillna(0, ["snapshot_rows", "branch_rows", "release_rows"])


def full_export(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Load the scanned history into all six tables of an empty warehouse, and return a summary per repository."""
    store = create_empty_store(spark)
    options = export.ExportOptions(release_pattern, zone)
    export.export_history(
        store, *read_tables(spark, folder, REFS, COMMIT_LOG), run_time, options
    )
    repo_stats = _join_repo_details(
        store.read(REPOS),
        _aggregate_per_repo(store, BRANCHES, "branch_rows"),
        _aggregate_per_repo(store, RELEASES, "release_rows"),
        _aggregate_per_repo(
            store,
            COMMITS,
            "commit_rows",
            released_commits=count("release_timestamp"),
            lead_days=F.sum(lead_days()),
        ),
        _aggregate_per_repo(store, COMMIT_EDGES, "edge_rows"),
    )
    return repo_stats.fillna(0).select(
        "repo_name",
        "branch_rows",
        "release_rows",
        "commit_rows",
        "edge_rows",
        "released_commits",
        "lead_days",
    )


def export_backfill(
    spark: SparkSession,
    folder: str,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Backfill a warehouse from the timestamped ref listings, and return the load metrics for each listing."""
    store = copy_store(spark, folder, REPOS, SNAPSHOTS, BRANCHES, RELEASES)
    return export.export_backlog(
        store, *read_tables(spark, folder, REF_SCANS, COMMIT_LOG), release_pattern, zone
    )


def export_run_log(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Export the history twice into a populated warehouse, and return each step's row counts and duration."""
    store = copy_store(spark, folder, *WAREHOUSE_TABLES)
    options = export.ExportOptions(release_pattern, zone, keep_log=True)
    for _ in range(2):
        export.export_files(store, Store(spark, folder), run_time, options)
    return store.read(run_log.EXPORT_STEPS)


def warehouse_retention(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    days_to_keep: int = retention.DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Archive expired snapshots and the commits reachable only from them.

    Returns the kept and archived row counts per table and repository.
    """
    tables = (SNAPSHOTS, BRANCHES, RELEASES, COMMITS, COMMIT_EDGES)
    store = copy_store(spark, folder, *tables)
    archive = create_empty_store(spark)
    retention.archive_old_rows(
        store, archive, datetime.combine(as_of, time()), days_to_keep
    )
    stores_by_metric = {"rows_kept": store, "rows_archived": archive}
    labeled_dfs = [
        source.read(table)
        .distinct()
        .select(lit(table.name).alias("table_name"), "repo_name", lit(name).alias("at"))
        for name, source in stores_by_metric.items()
        for table in tables
    ]
    counts = [count_if(col("at") == name).alias(name) for name in stores_by_metric]
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("table_name", "repo_name")
        .agg(*counts)
    )


def repo_delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delete requests, and return each repository's row counts before and after."""
    store = copy_store(spark, folder, *WAREHOUSE_TABLES)
    before = audit.row_counts(store).withColumnRenamed("row_count", "rows_before")
    maintenance.delete_repos(store, read_table(spark, folder, REPO_CHANGES), erase=True)
    after = audit.row_counts(store).withColumnRenamed("row_count", "rows_after")
    return before.join(after, ["table_name", "repo_name"], "left").fillna(0)


def repo_rename_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rename requests, and return each repository's row counts under its new name."""
    store = copy_store(spark, folder, *WAREHOUSE_TABLES)
    renames = maintenance.rename_repos(
        store, read_table(spark, folder, REPO_CHANGES)
    ).toDF("former_name", "repo_name")
    counts = audit.row_counts(store).join(renames, "repo_name", "left")
    return counts.select("table_name", "repo_name", "former_name", "row_count")


def kpi_report_publish(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the five reports, and return one row per registered repository, measure and period."""
    warehouse = Store(spark, folder).require(REPOS, SNAPSHOTS, BRANCHES, COMMITS)
    output_path = new_scratch_path(spark, "reports")
    publishing.publish_reports(warehouse, output_path, as_of)
    return publishing.read_published_measures(spark, output_path)


def kpi_report_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    run_time: datetime = RUN_TIME,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Publish the reports, export the scanned history, then refresh the reports incrementally from the changed rows.

    Returns every measure with its ``earlier_amount`` and new ``amount``; either is null if missing from that version.
    """
    warehouse = copy_store(spark, folder, *WAREHOUSE_TABLES)
    output_path = new_scratch_path(spark, "reports")
    publishing.publish_reports(warehouse, output_path, as_of, keep_totals=True)
    before = materialize(
        publishing.read_published_measures(spark, output_path).withColumnRenamed(
            "amount", "earlier_amount"
        )
    )
    export.export_files(
        warehouse,
        Store(spark, folder),
        run_time,
        export.ExportOptions(release_pattern, zone),
    )
    publishing.publish_reports(warehouse, output_path, as_of, keep_totals=True)
    return before.join(
        publishing.read_published_measures(spark, output_path),
        ["repo_name", "measure", "period"],
        "full",
    )


def jdbc_export(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the warehouse to an in-process database, and profile the resulting tables."""
    with trial_database(spark) as database:
        copy_to_database(copy_store(spark, folder, *WAREHOUSE_TABLES), database)
        profiles = [
            _profile_table(database.read(table), table) for table in WAREHOUSE_TABLES
        ]
        return materialize(reduce(DataFrame.union, profiles))


def jdbc_release_merge(
    spark: SparkSession,
    folder: str,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Load the releases into an in-process database, upsert the current tags and read the table back."""
    existing_releases, refs, commit_log = read_tables(
        spark, folder, RELEASES, REFS, COMMIT_LOG
    )
    with trial_database(spark) as database:
        prepare_database(database)
        database.merge(RELEASES, existing_releases)
        incoming = screening.validate_releases(refs, commit_log, release_pattern, zone)
        merge_releases_into_database(
            database, incoming, quarantine=create_empty_store(spark)
        )
        return materialize(database.read(RELEASES))


def _get_commit_load_outcomes(store: Store, before: DataFrame) -> DataFrame:
    edges_by_child = store.read(COMMIT_EDGES).groupBy(
        "repo_name", col("commit_child_hash").alias("commit_hash")
    )
    edge_counts = edges_by_child.agg(
        size(collect_set("commit_parent_hash")).cast("long").alias("parent_edges")
    )
    return with_merge_outcome(
        store.read(COMMITS).join(edge_counts, COMMIT_KEY, "left").fillna(0),
        before,
        COMMIT_KEY,
    )


def _flag_new_repos(store: Store, before: DataFrame) -> DataFrame:
    repos = with_merge_outcome(store.read(REPOS), before, REPOS.key)
    return repos.select("repo_name", (col("outcome") == "inserted").alias("is_new"))


def _aggregate_per_repo(
    store: Store, table: Table, count_alias: str, **extra_aggs: Column
) -> DataFrame:
    aggs = {count_alias: count("*")} | extra_aggs
    return (
        store.read(table)
        .groupBy("repo_name")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )


def _join_repo_details(repos: DataFrame, *detail_dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.join(df, "repo_name", "left"), detail_dfs, repos)


def _profile_table(df: DataFrame, table: Table) -> DataFrame:
    timestamps = array(*table.columns_of(TIME)).cast("array<timestamp_ntz>")
    return df.groupBy(lit(table.name).alias("table_name"), "repo_name").agg(
        count("*").alias("row_count"),
        F.min(array_min(timestamps)).alias("first_time"),
        F.max(array_max(timestamps)).alias("last_time"),
        F.sum(length(concat(*table.columns_of(TEXT)))).alias("text_length"),
    )
