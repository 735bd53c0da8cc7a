"""Tests for the streaming jobs with late and duplicate rows, and with restarts between batches."""

import time
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadline.cli import main
from leadline.schemas import (
    BRANCHES,
    COMMIT_LOG,
    COMMITS,
    REF_SCANS,
    REFS,
    REJECTS,
    RELEASES,
    REPO_CHANGES,
    SNAPSHOTS,
    Table,
)
from leadline.sources.store import Change, Store
from leadline.streaming import commits, listings
from tests import demo
from tests.helpers import (
    make_arrow_table,
    parse_ts,
    make_df,
    collect_sorted,
    count_rows_read,
)

MAIN, TAG = "refs/heads/main", "refs/tags/app@1"
EARLY = "2025-01-01 10:00:01"
MIDDLE = "2025-01-01 10:00:02"
LATE = "2025-02-01 10:00:00"


class Job:
    """Test harness that runs a streaming job through the CLI. Each run processes all available input, then stops."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        for table in (REF_SCANS, REFS, COMMIT_LOG, COMMITS):
            (folder / "feeds" / table.name).mkdir(parents=True)
        pq.write_table(
            make_arrow_table(COMMIT_LOG.schema, demo.commit_rows()),
            folder / "commit_log.parquet",
        )

    def deliver(self, table: Table, rows: list[tuple]) -> "Job":
        """Add an input file to the table's feed atomically, so a running job never reads a partial file."""
        staging_file = self.folder / f"{uuid.uuid4()}.parquet"
        pq.write_table(make_arrow_table(table.schema, rows), staging_file)
        staging_file.rename(self.folder / "feeds" / table.name / staging_file.name)
        return self

    def run(self, name: str, *options: str) -> None:
        path_options = [
            f"--feeds={self.folder}/feeds",
            f"--history={self.folder}",
            f"--output={self.folder}/out",
        ]
        main(["stream", name, *path_options, *options])

    def asking(self, *csv_lines: str) -> str:
        """Write repository change requests to a CSV file and return the CLI option that points to it."""
        (self.folder / "requests.csv").write_text(
            "\n".join([",".join(REPO_CHANGES.columns), *csv_lines])
        )
        return f"--requests={self.folder}/requests.csv"

    def rows(self, table: Table, *columns: str) -> list[tuple]:
        return collect_sorted(
            Store(self.spark, f"{self.folder}/out").read(table), *columns
        )


@pytest.fixture
def job(spark, tmp_path) -> Job:
    return Job(spark, tmp_path)


def test_late_rows_are_added_to_snapshot_of_their_scan(job):
    job.deliver(REF_SCANS, demo.listing_rows(MIDDLE, {MAIN: "H"})).run("snapshots")
    late_rows = demo.listing_rows(
        MIDDLE, {MAIN: "H", "refs/heads/late": "J", "refs/heads/bad": None}
    )
    job.deliver(REF_SCANS, late_rows + demo.listing_rows(EARLY, {TAG: "B"})).run(
        "snapshots"
    )
    assert job.rows(SNAPSHOTS) == [
        ("demo", 1, parse_ts("2025-01-01 10:00")),
        ("demo", 2, parse_ts("2025-01-01 10:00")),
    ]
    assert job.rows(BRANCHES) == [
        ("demo", 1, "refs/heads/late", "J"),
        ("demo", 1, MAIN, "H"),
    ]
    assert job.rows(REJECTS) == [("demo", "branch", "refs/heads/bad", "no_commit")]


def test_release_is_updated_only_by_newer_valid_scan_row(job):
    job.deliver(
        REF_SCANS, demo.listing_rows(MIDDLE, {TAG: "E", "refs/tags/lib@1": "E"})
    ).run("releases")
    second_batch = demo.listing_rows(EARLY, {TAG: "B"}) + demo.listing_rows(
        LATE, {TAG: "Z", "refs/tags/lib@1": "A"}
    )
    job.deliver(REF_SCANS, second_batch).run("releases")
    assert job.rows(RELEASES, "release_name", "commit_hash") == [
        (TAG, "E"),
        ("refs/tags/lib@1", "A"),
    ]
    assert job.rows(REJECTS) == [("demo", "release", TAG, "unknown_commit")]


def test_late_scan_corrects_ref_moves(job):
    first_batch = demo.listing_rows(EARLY, {MAIN: "A"}) + demo.listing_rows(
        LATE, {MAIN: "B"}
    )
    job.deliver(REF_SCANS, first_batch).run("ref-moves")
    assert job.rows(listings.REF_MOVES) == [
        ("demo", MAIN, parse_ts(LATE), "branch", parse_ts(EARLY), "A", "B")
    ]
    job.deliver(REF_SCANS, demo.listing_rows(MIDDLE, {MAIN: "B"})).run("ref-moves")
    assert job.rows(listings.REF_MOVES) == [
        ("demo", MAIN, parse_ts(MIDDLE), "branch", parse_ts(EARLY), "A", "B")
    ]


def test_late_scan_backdates_first_seen(job):
    job.deliver(REF_SCANS, demo.listing_rows(MIDDLE, {TAG: "C"})).run("first-releases")
    earlier_and_later_rows = demo.listing_rows(EARLY, {TAG: "A"}) + demo.listing_rows(
        LATE, {TAG: "D"}
    )
    job.deliver(REF_SCANS, earlier_and_later_rows).run("first-releases")
    first_seen = {
        "A": parse_ts(EARLY),
        "B": parse_ts(MIDDLE),
        "C": parse_ts(MIDDLE),
        "D": parse_ts(LATE),
    }
    assert (
        dict(job.rows(listings.FIRST_RELEASES, "commit_hash", "first_seen"))
        == first_seen
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "after its commit"]
)
def test_failed_batch_is_applied_exactly_once_after_replay(job, monkeypatch, committed):
    first_batch = demo.commit_rows(
        {"A": ("2099-01-01", ""), "B": ("2024-01-01", "A"), "U": (None, "")}
    )
    job.deliver(COMMIT_LOG, first_batch).run("commits")
    job.deliver(
        COMMIT_LOG,
        first_batch
        + demo.commit_rows(
            {"C": ("2024-01-07 23:59:59", "AB"), "D": ("2024-01-02", "AA")}
        ),
    )

    def failing_publish(store, staged, progress=None, original_publish=Store.publish):
        if committed:
            original_publish(store, staged, progress)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Store, "publish", failing_publish)
        job.run("commits")
    job.run("commits")
    assert job.rows(COMMIT_LOG, "commit_hash") == [("A",), ("B",), ("C",), ("D",)]
    assert job.rows(
        commits.WEEKLY_ACTIVITY, "last_commit", "commit_count", "merge_commits"
    ) == [
        (parse_ts("2024-01-07 23:59:59"), 3, 1),
        (parse_ts("2099-01-01"), 1, 0),
    ]
    assert job.rows(REJECTS) == [("demo", "commit", "U", "undated")]


def test_job_fails_when_checkpoint_is_older_than_output_tables(spark, job):
    Store(spark, f"{job.folder}/out").commit([], progress={"commit_ingest": 5})
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        job.deliver(COMMIT_LOG, demo.commit_rows()).run("commits")


def test_refs_join_commits_regardless_of_arrival_order(job):
    a, b = demo.commit_rows()[:2]
    job.deliver(REFS, demo.ref_rows({MAIN: "B"})).deliver(
        COMMIT_LOG, [a, ("fork", *b[1:])]
    ).run("dated-refs")
    assert job.rows(commits.DATED_REFS) == []
    job.deliver(REFS, demo.ref_rows({MAIN: "B", TAG: "A"})).deliver(
        COMMIT_LOG, [a, b, b]
    ).run("dated-refs")
    assert job.rows(commits.DATED_REFS) == [
        ("demo", MAIN, "branch", "B", b[2]),
        ("demo", TAG, "release", "A", a[2]),
    ]


def test_running_mean_does_not_truncate_intermediate_results(job):
    def make_released_commit(commit_hash: str, day: int) -> tuple:
        return (
            "demo",
            commit_hash,
            parse_ts(f"2024-01-{day:02}"),
            parse_ts("2024-01-10"),
        )

    job.deliver(
        COMMITS,
        [
            make_released_commit("A", 9),
            make_released_commit("B", 8),
            ("demo", "U", parse_ts("2024-01-01"), None),
        ],
    ).run("lead-time")
    job.deliver(COMMITS, [make_released_commit("C", 7)]).run("lead-time")
    assert job.rows(commits.MONTHLY_LEAD_TIME) == [
        ("demo", parse_ts("2024-01-01").date(), 3, 2, 3)
    ]


def test_stream_respects_release_pattern_and_time_zone_options(job):
    job.deliver(REF_SCANS, demo.listing_rows(MIDDLE, {"refs/tags/v1": "A", TAG: "B"}))
    job.run("releases", "--release-pattern=refs/tags/v.*", "--zone=Asia/Tokyo")
    assert job.rows(RELEASES, "release_name", "release_timestamp") == [
        ("refs/tags/v1", parse_ts("2023-01-10 18:00"))
    ]


def test_late_row_for_deleted_repo_creates_new_snapshot(job):
    job.deliver(REF_SCANS, demo.listing_rows(MIDDLE, {MAIN: "H"})).run("snapshots")
    (job.folder / "requests.csv").write_text(
        ",".join(REPO_CHANGES.columns) + "\n1,demo,delete,,\n"
    )
    main(
        [
            "change-repos",
            f"--warehouse={job.folder}/out",
            f"--requests={job.folder}/requests.csv",
        ]
    )
    job.deliver(REF_SCANS, demo.listing_rows(MIDDLE, {"refs/heads/late": "J"})).run(
        "snapshots"
    )
    assert (
        job.rows(BRANCHES, "snapshot_id")
        == job.rows(SNAPSHOTS, "snapshot_id")
        == [(2,)]
    )


def test_deleted_repo_is_reingested_and_renamed_repo_is_deduplicated(job):
    def make_two_commits_per_repo(*repos: str) -> list[tuple]:
        return [row for repo in repos for row in demo.commit_rows(repo=repo)[:2]]

    job.deliver(COMMIT_LOG, make_two_commits_per_repo("gone", "old", "stuck")).run(
        "commits"
    )
    requests_option = job.asking(
        "1,gone,delete,,", "2,old,rename,new,", "3,stuck,rename,old,"
    )
    job.run("commits", requests_option)
    assert job.rows(COMMIT_LOG) == make_two_commits_per_repo("new", "stuck")
    job.deliver(COMMIT_LOG, make_two_commits_per_repo("gone", "new", "old")).run(
        "commits"
    )
    job.run("commits", requests_option)
    assert job.rows(COMMIT_LOG) == make_two_commits_per_repo(
        "gone", "new", "old", "stuck"
    )
    assert job.rows(commits.WEEKLY_ACTIVITY, "commit_count") == 8 * [(1,)]
    assert job.rows(REJECTS) == [("stuck", "rename", "old", "name_taken")]


def test_totals_reset_on_repo_delete_and_carry_over_on_rename(job):
    def make_released_commits(*repos: str, day: int) -> list[tuple]:
        return [
            (repo, f"c{day}", parse_ts(f"2024-01-{day:02}"), parse_ts("2024-01-10"))
            for repo in repos
        ]

    job.deliver(COMMITS, make_released_commits("gone", "old", day=1)).run("lead-time")
    job.deliver(COMMITS, make_released_commits("gone", "new", day=9))
    job.run("lead-time", job.asking("1,gone,delete,,", "2,old,rename,new,"))
    totals = job.rows(
        commits.MONTHLY_LEAD_TIME, "repo_name", "commit_count", "average_lead_time"
    )
    assert totals == [("gone", 1, 1), ("new", 2, 5)]


def test_refs_join_commits_of_renamed_repo_but_not_deleted_repo(job):
    job.deliver(
        COMMIT_LOG, demo.commit_rows(repo="gone") + demo.commit_rows(repo="old")
    ).run("dated-refs")
    job.deliver(
        REFS, demo.ref_rows({MAIN: "A"}, "gone") + demo.ref_rows({MAIN: "A"}, "new")
    )
    job.run("dated-refs", job.asking("1,gone,delete,,", "2,old,rename,new,"))
    assert job.rows(commits.DATED_REFS, "repo_name") == [("new",)]
    assert job.rows(commits.PENDING_REFS, "repo_name") == [("gone",)]


def test_stream_output_can_be_compacted_between_runs(spark, job):
    for expected_count, commit_hash in enumerate("AB", start=1):
        job.deliver(
            COMMITS,
            [("demo", commit_hash, parse_ts("2024-01-01"), parse_ts("2024-01-02"))],
        ).run("lead-time")
        main(["compact", f"--warehouse={job.folder}/out"])
        (folder,) = (
            Store(spark, f"{job.folder}/out").folders(commits.MONTHLY_LEAD_TIME).base
        )
        assert collect_sorted(spark.read.parquet(folder), "commit_count") == [
            (expected_count,)
        ]


@pytest.mark.parametrize(
    "name", ["snapshots", "releases", "ref-moves", "first-releases", "delivery"]
)
def test_small_batch_skips_most_rows_of_unrelated_repos(spark, job, name):
    other_repos = [f"other-{i:03}" for i in range(500)]
    history = {f"c{i}": ("2024-01-01", []) for i in range(100)}
    tips = {
        f"refs/{kind}/a@{commit[1:]}": commit
        for kind in ("heads", "tags")
        for commit in history
    }
    commit_rows = [
        row for repo in other_repos for row in demo.commit_rows(history, repo)
    ] + demo.commit_rows()
    Store(spark, str(job.folder)).commit(
        [Change("replace", COMMIT_LOG, make_df(spark, COMMIT_LOG, commit_rows))]
    )
    job.deliver(
        REF_SCANS,
        [row for repo in other_repos for row in demo.listing_rows(EARLY, tips, repo)],
    )
    job.deliver(COMMIT_LOG, commit_rows).run(name)

    job.deliver(REF_SCANS, demo.listing_rows(LATE, {MAIN: "H", TAG: "E"}))
    assert (
        0
        < count_rows_read(spark, lambda: job.run(name), job.folder / "log")
        < len(commit_rows) / 5
    )
