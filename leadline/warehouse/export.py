"""Export scanned history or Git mirrors to the warehouse.

Each run is a single atomic commit. If it fails, readers see no partial results and a rerun starts from scratch.
"""

import operator
from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from leadline.cluster import materialize, running
from leadline.functions.ref_names import RELEASE_PATTERN, is_release
from leadline.functions.times import utc_now
from leadline.history.refs import filter_by_repos
from leadline.operators.ordering import with_previous, with_running_total
from leadline.schemas import (
    BRANCHES,
    COMMIT_LOG,
    COMMITS,
    LISTING_KEY,
    REFS,
    REJECTS,
    RELEASES,
    REPOS,
    SNAPSHOT_KEY,
    SNAPSHOTS,
)
from leadline.sources.git import PROCESSED_TIPS, MirrorScan
from leadline.sources.manifest import read_unprocessed_rows
from leadline.sources.store import Change, Store
from leadline.warehouse import loading
from leadline.warehouse.incremental import REPO_LOADS, plan_commit_load, with_repo_sizes
from leadline.warehouse.known_history import tagged_times
from leadline.warehouse.run_log import RunLog, Step
from leadline.warehouse.screening import (
    ValidationResult,
    validate_releases,
    validate_repos,
    is_too_long,
)


@dataclass(frozen=True)
class ExportOptions:
    """Export settings: the release tag pattern, the time zone of stored timestamps, and whether to load commits.

    With ``keep_log``, the run logs row counts and durations per step, and steps run sequentially, not concurrently.
    """

    release_pattern: str = RELEASE_PATTERN
    zone: str = "UTC"
    load_commits: bool = True
    keep_log: bool = False


@dataclass
class ExportRun:
    """A single export of timestamped ref listings, planned step by step.

    Each ``(repo_name, scanned_at)`` pair in ``listings`` becomes a snapshot, even if ``listed_refs``
    has no rows for it, as with an empty repository.
    """

    store: Store
    listings: DataFrame
    listed_refs: DataFrame
    commit_log: DataFrame
    options: ExportOptions

    def __post_init__(self) -> None:
        self.store.check_reachable()

    @cached_property
    def listed(self) -> DataFrame:
        """The distinct listing keys. Most steps need only these, whereas ``listings`` may have one row per ref."""
        return materialize(self.listings.select(*LISTING_KEY).distinct())

    @cached_property
    def snapshots(self) -> DataFrame:
        return loading.assign_snapshot_ids(
            self.store, self.listed.where(~is_too_long("repo_name")), self.options.zone
        )

    @cached_property
    def releases(self) -> ValidationResult:
        """All release tag observations, split into accepted and rejected rows."""
        pattern = self.options.release_pattern
        tags = materialize(self.listed_refs.where(is_release(pattern=pattern)))
        commit_times = tagged_times(with_repo_sizes(self.store), tags, self.commit_log)
        return validate_releases(tags, commit_times, pattern, self.options.zone)

    def repo_step(self) -> Step:
        repos = validate_repos(self.listed)
        return Step.screening(repos, loading.register_repos(self.store, repos))

    def snapshot_step(self) -> Step:
        return Step.screening(
            validate_repos(self.listed), [Change("append", SNAPSHOTS, self.snapshots)]
        )

    def branch_step(self) -> Step:
        branches = loading.build_branch_rows(self.listed_refs, self.snapshots)
        if self.options.keep_log:
            # The run log also counts these rows, so materialize them to avoid validating the refs twice.
            branches = ValidationResult(*map(materialize, branches))
        return Step.screening(branches, loading.append_branches(self.store, branches))

    def release_step(self) -> Step:
        latest = ValidationResult(
            loading.get_latest_releases(self.releases.accepted), self.releases.rejected
        )
        return Step.screening(latest, loading.upsert_releases(self.store, latest))

    def commit_step(self) -> Step:
        """Plan the commit load. Requires one listing per repository, as attribution uses all listed refs at once."""
        pattern = self.options.release_pattern
        zone = self.options.zone
        load_plan = plan_commit_load(
            self.store, self.listed_refs, self.commit_log, pattern, zone
        )

        def read_row_counts(updated_store: Store) -> DataFrame:
            loads = updated_store.read(REPO_LOADS).join(
                self.listed, "repo_name", "left_semi"
            )
            return loads.withColumnsRenamed(
                {"reached_commits": "rows_seen", "rejected_commits": "rows_rejected"}
            )

        return Step(load_plan.changes, read_row_counts)

    def snapshot_changes(self) -> list[Change]:
        return [
            change
            for step in (self.repo_step, self.snapshot_step, self.branch_step)
            for change in step().changes
        ]

    def commit(
        self, log: RunLog | None = None, extra_changes: Sequence[Change] = ()
    ) -> None:
        """Write the output of all steps and any ``extra_changes``, and publish them atomically.

        Snapshots and releases are written while the commit graph is still being traversed. Only the rejects wait
        for every step to finish.
        """
        slow_steps = {RELEASES: self.release_step} | (
            {COMMITS: self.commit_step} if self.options.load_commits else {}
        )
        if log is not None:
            steps = {
                REPOS: self.repo_step,
                SNAPSHOTS: self.snapshot_step,
                BRANCHES: self.branch_step,
            } | slow_steps
            log.finish(steps, lambda: self.snapshots, *extra_changes)
            return
        planners = [
            self.snapshot_changes,
            *[lambda step=step: step().changes for step in slow_steps.values()],
        ]
        with running(
            self.store.spark, operator.call, [*planners, lambda: extra_changes]
        ) as futures:
            data_changes = [
                _iter_plan_changes([future], to_rejects=False) for future in futures
            ]
            self.store.commit_in_parts(
                [*data_changes, _iter_plan_changes(futures, to_rejects=True)]
            )


def export_history(
    store: Store,
    refs: DataFrame,
    commit_log: DataFrame,
    run_time: datetime | None = None,
    options: ExportOptions = ExportOptions(),
    extra_changes: Sequence[Change] = (),
) -> DataFrame:
    """Register each repository in ``refs``, snapshot its branches, and merge its releases and commits.

    Returns the new snapshots. Only history that the new refs and commits can affect is traversed, so a rerun on the
    same input adds only snapshots and branch rows. ``commit_log`` may omit commits passed to earlier loads.
    Any ``extra_changes`` are committed atomically with the run.
    """
    run_time = run_time or utc_now()
    listed_refs = loading.add_scan_timestamp(refs, run_time)
    export = ExportRun(store, listed_refs, listed_refs, commit_log, options)
    export.commit(RunLog(store, run_time) if options.keep_log else None, extra_changes)
    return SNAPSHOTS.conform(export.snapshots)


def export_files(
    store: Store,
    source: Store,
    run_time: datetime | None = None,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Run ``export_history`` on the tables in ``source``, reading only new and modified commit log files."""
    unprocessed = read_unprocessed_rows(store, source, COMMIT_LOG)
    manifest_changes = unprocessed.changes if options.load_commits else []
    return export_history(
        store,
        source.require(REFS).read(REFS),
        unprocessed.rows,
        run_time,
        options,
        manifest_changes,
    )


def export_mirrors(
    store: Store,
    manifest: DataFrame,
    mirror_root: str = "",
    run_time: datetime | None = None,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Like ``export_history``, but read directly from Git. Empty mirrors get a snapshot; broken ones are rejected.

    Processed tips are recorded in the warehouse, so later runs read only the commits added since.
    """
    store.check_reachable()
    run_time = run_time or utc_now()
    log = RunLog(store, run_time) if options.keep_log else None
    if options.load_commits:
        processed_tips = store.read(PROCESSED_TIPS)
        scan = MirrorScan(
            manifest,
            mirror_root,
            handled=processed_tips if store.has(PROCESSED_TIPS) else None,
        )
        commits = materialize(scan.commit_log())
        tip_changes = [
            Change.between(
                PROCESSED_TIPS,
                filter_by_repos(processed_tips, scan.found().select("repo_name")),
                scan.tips(),
            )
        ]
    else:
        scan = MirrorScan(manifest, mirror_root, "tagged")
        commits, tip_changes = scan.commits(), []
    listed_refs, listings = (
        loading.add_scan_timestamp(df, run_time) for df in (scan.refs(), scan.found())
    )
    export = ExportRun(store, listings, listed_refs, commits, options)
    export.commit(log, [*tip_changes, loading.record_rejects(store, scan.missing())])
    return SNAPSHOTS.conform(export.snapshots)


def export_backlog(
    store: Store,
    ref_scans: DataFrame,
    commit_log: DataFrame,
    release_pattern: str = RELEASE_PATTERN,
    zone: str = "UTC",
) -> DataFrame:
    """Backfill timestamped listings in a single pass, with the same result as exporting them in order.

    Returns one row per listing with its snapshot and its branch and release counts.
    """
    export = ExportRun(
        store,
        ref_scans,
        ref_scans,
        commit_log,
        ExportOptions(release_pattern, zone, load_commits=False),
    )
    releases_before = store.read(RELEASES)
    export.commit()
    return _build_ref_timeline(
        export.snapshots,
        store.read(BRANCHES),
        export.releases.accepted,
        releases_before,
    )


def _iter_plan_changes(futures: list[Future], to_rejects: bool) -> Iterator[Change]:
    for future in futures:
        yield from (
            change
            for change in future.result()
            if (change.table is REJECTS) == to_rejects
        )


def _build_ref_timeline(
    snapshots: DataFrame,
    branches: DataFrame,
    observations: DataFrame,
    releases_before: DataFrame,
) -> DataFrame:
    """Count branches and releases per listing. Existing releases get a null ``scanned_at`` so that they sort first."""
    release_history = observations.select(
        *RELEASES.key, "commit_hash", "scanned_at"
    ).unionByName(
        releases_before.select(*RELEASES.key, "commit_hash"), allowMissingColumns=True
    )
    release_counts = (
        with_previous(
            release_history, RELEASES.key, ["scanned_at"], {"old_hash": "commit_hash"}
        )
        .groupBy(*LISTING_KEY)
        .agg(
            count_if(col("old_hash").isNull()).alias("releases_inserted"),
            count_if(col("old_hash") != col("commit_hash")).alias("releases_moved"),
        )
    )
    counts = (
        snapshots.join(
            branches.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("branch_rows")),
            SNAPSHOT_KEY,
            "left",
        )
        .join(release_counts, LISTING_KEY, "full")
        .fillna(0, ["branch_rows", "releases_inserted", "releases_moved"])
    )
    totals = with_running_total(
        counts, ["repo_name"], ["scanned_at"], col("releases_inserted"), "release_rows"
    )
    return totals.where(col("scanned_at").isNotNull())
