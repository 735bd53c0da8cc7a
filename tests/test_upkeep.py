"""Tests for compaction, erasure, retention, the run log and incremental publishing. Each step reopens the store."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from leadline.cli import main
from leadline.plans import loads, loads_sql
from leadline.schemas import (
    BRANCHES,
    COMMIT_EDGES,
    COMMITS,
    REPO_CHANGES,
    REPOS,
    SNAPSHOTS,
    WAREHOUSE_TABLES,
)
from leadline.sources import store as store_module
from leadline.sources.store import Change, Store
from leadline.warehouse import loading, publishing, retention, run_log, totals
from leadline.warehouse.export import ExportOptions, export_history
from tests import demo
from tests.helpers import parse_ts, make_df, collect_sorted
from tests.sql_check import assert_same_result

REPORTS = [
    "active_branches",
    "inactive_branches",
    "unreleased_commits",
    "lead_time_by_month",
    "released_commits",
]
TIPS_WITHOUT_OPEN_BRANCH = {
    name: commit for name, commit in demo.TIPS.items() if commit != "J"
}


@pytest.fixture
def opened(spark, tmp_path):
    return lambda name="warehouse": Store(spark, str(tmp_path / name))


def list_files(folder) -> set:
    return {path for path in folder.rglob("*") if path.is_file()}


def test_retention_recovers_from_failure_and_restored_branch_reloads_archived_commits(
    spark, opened, monkeypatch
):
    export_history(opened(), *demo.history(spark), parse_ts("2024-01-01"))
    export_history(
        opened(), *demo.history(spark, TIPS_WITHOUT_OPEN_BRANCH), parse_ts("2024-01-02")
    )

    def archive(as_of: str) -> int:
        retention.archive_old_rows(
            opened(), opened("archive"), parse_ts(as_of), days_to_keep=10
        )
        return opened().version

    version = opened().version
    assert archive("2024-01-11") == version and opened("archive").version == 0
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(retention, "reopen_unreleased", lambda *_: 1 / 0)
        archive("2025-01-01")
    assert opened().version == version and archive(
        "2025-01-01"
    ) == version + 1 == archive("2025-01-01")
    assert collect_sorted(opened("archive").read(COMMITS), "commit_hash") == [
        ("I",),
        ("J",),
    ]
    assert collect_sorted(opened("archive").read(COMMIT_EDGES)) == [
        ("demo", "I", "E"),
        ("demo", "J", "I"),
    ]
    expected_counts = {SNAPSHOTS: 1, BRANCHES: 2, COMMITS: 8, COMMIT_EDGES: 8}
    assert {
        table: spark.read.parquet(*opened().folders(table).base).count()
        for table in expected_counts
    } == expected_counts

    export_history(opened(), *demo.history(spark))
    assert opened().read(COMMITS).count() == 10


def test_retention_archives_snapshots_but_keeps_commits_when_tip_is_unknown(
    spark, opened, capsys
):
    old_ts = parse_ts("2020-01-01")
    table_rows = {
        REPOS: [("demo",)],
        SNAPSHOTS: [("demo", 1, old_ts), ("demo", 2, old_ts), ("demo", 3, old_ts)],
        BRANCHES: [
            ("demo", 1, "refs/heads/gone", "A"),
            ("demo", 2, "refs/heads/main", "unloaded"),
        ],
        COMMITS: [("demo", "A", old_ts, None)],
    }
    opened().commit(
        Change("append", table, make_df(spark, table, rows))
        for table, rows in table_rows.items()
    )
    main(
        [
            "archive",
            f"--warehouse={opened().location}",
            f"--output={opened('archive').location}",
        ]
    )
    stdout = capsys.readouterr().out
    assert "demo keeps all its commits" in stdout and stdout.count(" bytes)") == 2
    assert (
        collect_sorted(opened().read(SNAPSHOTS), "snapshot_id") == [(2,), (3,)]
        and opened().read(COMMITS).count() == 1
    )


def test_failed_run_is_logged_as_unfinished(spark, opened, monkeypatch, capsys):
    def failing_upsert(store, releases):
        return [
            Change(
                "append",
                COMMITS,
                store.read(REPOS).select(raise_error("lost")).collect(),
            )
        ]

    opened().commit([Change("append", REPOS, make_df(spark, REPOS, [("other",)]))])
    options = ExportOptions(keep_log=True, load_commits=False)
    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="lost"):
        patch.setattr(loading, "upsert_releases", failing_upsert)
        export_history(opened(), *demo.history(spark), parse_ts("2024-01-01"), options)
    assert (
        opened().read(SNAPSHOTS).isEmpty() and opened().unused_folders(BRANCHES) == []
    )
    export_history(opened(), *demo.history(spark), parse_ts("2024-01-02"), options)
    failed_run, finished_run = collect_sorted(opened().read(run_log.EXPORT_RUNS))
    assert failed_run == (1, parse_ts("2024-01-01"), False, None) and finished_run[
        :3
    ] == (2, parse_ts("2024-01-02"), True)
    steps = collect_sorted(opened().read(run_log.EXPORT_STEPS))
    assert {step[0] for step in steps} == {2} and 0 < sum(
        step[-1] for step in steps
    ) <= finished_run[3]
    assert collect_sorted(opened().read(run_log.EXPORT_SNAPSHOTS)) == [("demo", 2, 1)]
    assert (
        main(["log", f"--warehouse={opened().location}"]) == 0
        and "|false" in capsys.readouterr().out
    )


def test_logged_step_counts_match_reference_sql(spark, odd_folder):
    assert_same_result(
        loads.export_run_log(spark, str(odd_folder)).drop("seconds"),
        loads_sql.STEP_COUNTS,
        odd_folder,
    )


def test_totals_refresh_incrementally_after_patch_compaction_unless_old_patches_expired(
    spark, opened, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 1)
    monkeypatch.setattr(store_module, "MAX_PATCH_SHARE", 1000)
    warehouse = opened()
    totals_store = opened("totals")
    full_refresh_versions = []
    original_fresh_totals = totals.fresh_totals
    monkeypatch.setattr(
        totals,
        "fresh_totals",
        lambda store: full_refresh_versions.append(store.version)
        or original_fresh_totals(store),
    )

    def upsert_released_commits(commits: str, release_date: str) -> None:
        df = make_df(
            spark,
            COMMITS,
            [
                ("demo", commit, parse_ts("2024-01-01"), parse_ts(release_date))
                for commit in commits
            ],
        )
        warehouse.commit([Change("upsert", COMMITS, df)])

    def assert_refresh_matches_full_recompute() -> None:
        for table, df in totals.refresh_totals(warehouse, totals_store).items():
            assert collect_sorted(df) == collect_sorted(
                original_fresh_totals(warehouse)[table]
            )

    warehouse.commit(
        [
            Change(
                "append",
                BRANCHES,
                make_df(spark, BRANCHES, [("demo", 1, "refs/heads/main", "D")]),
            )
        ]
    )
    upsert_released_commits("ABC", "2024-02-01")
    upsert_released_commits("AB", "2024-03-01")
    totals.refresh_totals(warehouse, totals_store)
    upsert_released_commits("BD", "2024-04-01")
    assert_refresh_matches_full_recompute()
    upsert_released_commits("C", "2024-05-01")
    warehouse.expire()
    assert_refresh_matches_full_recompute()
    assert full_refresh_versions == [3, 5]


def test_totals_refresh_incrementally_after_compaction_of_appended_snapshots(
    spark, opened, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_SMALL_APPENDS", 2)
    ts = parse_ts("2024-01-01")
    opened().commit(
        [
            Change(
                "append",
                COMMITS,
                make_df(spark, COMMITS, [("r", "A", ts, ts), ("r", "B", ts, None)]),
            )
        ]
    )

    def append_snapshot(snapshot_id: int, tip: str) -> None:
        opened().commit(
            [
                Change(
                    "append",
                    BRANCHES,
                    make_df(
                        spark, BRANCHES, [("r", snapshot_id, "refs/heads/main", tip)]
                    ),
                )
            ]
        )

    for snapshot_id, tip in enumerate("ABA"):
        append_snapshot(snapshot_id, tip)
    totals.refresh_totals(opened(), opened("totals"))
    append_snapshot(3, "B")
    monkeypatch.delattr(totals, "fresh_totals")
    tip_totals_df = totals.refresh_totals(opened(), opened("totals"))[totals.TIP_TOTALS]
    assert len(opened().folders(BRANCHES).base) == 2
    assert collect_sorted(tip_totals_df) == [
        ("r", 0, 1, 0),
        ("r", 1, 0, 1),
        ("r", 2, 1, 0),
        ("r", 3, 0, 1),
    ]
