"""Tests for exports, restarts, maintenance and audits, using the demo history."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from leadline.schemas import (
    BRANCHES,
    COMMIT_EDGES,
    COMMITS,
    REF_SCANS,
    REJECTS,
    RELEASES,
    REPO_CHANGES,
    REPOS,
    SNAPSHOTS,
    WAREHOUSE_TABLES,
)
from leadline.sources.store import Change, Store
from leadline.warehouse import loading
from leadline.warehouse.attribution import ATTRIBUTION, refresh_attribution
from leadline.warehouse.export import (
    ExportRun,
    ExportOptions,
    export_backlog,
    export_history,
)
from leadline.warehouse.screening import validate_releases
from tests import demo
from tests.helpers import parse_ts, make_df, collect_sorted

RUN_TIME = parse_ts("2024-03-15 01:59:45")

# Compared with the first export, one tag is moved, one is deleted and one is added.
RETAGGED_TIPS = {
    name: commit for name, commit in demo.TIPS.items() if name != "refs/tags/app@1.2"
} | {
    "refs/tags/app@1.0": "A",
    "refs/tags/app@1.3": "I",
}


@pytest.fixture(scope="module")
def first_export(spark, tmp_path_factory) -> Store:
    exported_store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    export_history(exported_store, *demo.make_history_with_fork(spark), RUN_TIME)
    return exported_store


@pytest.fixture
def warehouse(first_export, store) -> Store:
    store.adopt(first_export, *WAREHOUSE_TABLES)
    return store


def collect_tables(store: Store, tables=WAREHOUSE_TABLES) -> dict[str, list[tuple]]:
    reopened = Store(store.spark, store.location)
    return {table.name: collect_sorted(reopened.read(table)) for table in tables}


def test_reexport_adds_only_snapshots_and_branch_rows(spark, warehouse):
    folders_before = {
        table: warehouse.folders(table)
        for table in (REPOS, RELEASES, COMMITS, COMMIT_EDGES)
    }
    new_snapshots_df = export_history(warehouse, *demo.make_history_with_fork(spark))
    assert collect_sorted(new_snapshots_df, "repo_name", "snapshot_id") == [
        ("demo", 3),
        ("fork", 4),
    ]
    assert warehouse.read(BRANCHES).count() == 12
    assert {
        table: warehouse.folders(table) for table in folders_before
    } == folders_before


def test_moved_tags_are_upserted_and_deleted_tags_are_kept_but_excluded_from_attribution(
    spark, warehouse
):
    export_history(warehouse, *demo.history(spark, RETAGGED_TIPS))
    tagged_commits = [
        commit
        for _, commit in collect_sorted(
            warehouse.read(RELEASES), "release_name", "commit_hash"
        )
    ]
    assert tagged_commits == ["A", "E", "G", "I", "E"]
    release_times = dict(
        collect_sorted(
            warehouse.read(COMMITS).where("repo_name = 'demo'"),
            "commit_hash",
            "release_timestamp",
        )
    )
    assert (release_times["B"], release_times["G"], release_times["I"]) == (
        parse_ts("2024-01-05 00:01"),
        None,
        parse_ts("2024-02-01 09:00"),
    )


def test_invalid_records_are_rejected_once_with_a_reason(spark, store):
    long_branch = "refs/heads/" + "b" * 90
    tips = {
        "refs/tags/a@1": None,
        "refs/tags/a@2": "Z",
        "refs/tags/a@3": "B",
        "refs/tags/a@4": "C",
        long_branch: "D",
    }
    history = demo.history(
        spark, tips, demo.COMMITS | {"B": (None, "A"), "C": ("2099-01-01", "")}
    )
    for _ in range(2):
        export_history(store, *history)
    assert collect_sorted(store.read(REJECTS), "item_name", "reason") == [
        ("B", "undated"),
        ("C", "time_out_of_range"),
        (long_branch, "name_too_long"),
        ("refs/tags/a@1", "no_commit"),
        ("refs/tags/a@2", "unknown_commit"),
        ("refs/tags/a@3", "undated"),
        ("refs/tags/a@4", "time_out_of_range"),
    ]
    assert collect_sorted(store.read(COMMITS), "commit_hash") == [("A",), ("D",)]
    assert collect_sorted(store.read(COMMIT_EDGES)) == [("demo", "D", "B")]


def test_timestamps_are_stored_in_configured_time_zone(spark, store):
    export_history(
        store,
        *demo.history(spark, {"refs/tags/a@1": "A"}),
        RUN_TIME,
        ExportOptions(zone="Asia/Tokyo")
    )
    assert collect_tables(store, [SNAPSHOTS, RELEASES, COMMITS]) == {
        "snapshots": [("demo", 1, parse_ts("2024-03-15 11:00"))],
        "releases": [("demo", "refs/tags/a@1", parse_ts("2023-01-10 18:00"), "A", "A")],
        "commits": [
            ("demo", "A", parse_ts("2023-01-10 18:00"), parse_ts("2023-01-10 18:00"))
        ],
    }


def test_interrupted_export_is_not_visible_and_restart_adds_no_duplicates(
    spark, warehouse
):
    tables_before, (refs_df, commit_log_df) = collect_tables(warehouse), demo.history(
        spark, RETAGGED_TIPS
    )
    ref_scans_df = loading.add_scan_timestamp(refs_df, RUN_TIME)
    export_run = ExportRun(
        warehouse, ref_scans_df, ref_scans_df, commit_log_df, ExportOptions()
    )
    failing_df = warehouse.read(RELEASES).withColumn("commit_hash", raise_error("lost"))
    with pytest.raises(PySparkException, match="lost"):
        warehouse.commit(
            [*export_run.snapshot_changes(), Change("upsert", RELEASES, failing_df)]
        )
    assert (
        warehouse.unused_folders(BRANCHES) == []
        and collect_tables(warehouse) == tables_before
    )
    warehouse.stage(export_run.snapshot_changes())
    assert (
        warehouse.unused_folders(BRANCHES)
        and collect_tables(warehouse) == tables_before
    )

    reopened = Store(spark, warehouse.location)
    export_history(reopened, refs_df, commit_log_df, RUN_TIME)
    assert collect_sorted(reopened.read(BRANCHES).groupBy("snapshot_id").count()) == [
        (1, 3),
        (2, 3),
        (3, 3),
    ]


def test_backlog_export_matches_sequential_exports(
    spark, first_export, warehouse, tmp_path
):
    tips_by_scan_time = {
        "2024-04-01 10:00:01": RETAGGED_TIPS,
        "2024-04-01 10:00:02": demo.TIPS | {"refs/tags/app@1.3": None},
    }
    sequential_store = Store(spark, str(tmp_path / "in turn"))
    sequential_store.adopt(first_export, *WAREHOUSE_TABLES)
    for scanned_at, tips in tips_by_scan_time.items():
        export_history(
            sequential_store,
            *demo.history(spark, tips),
            parse_ts(scanned_at),
            ExportOptions(load_commits=False)
        )
    ref_scans = [
        row
        for scan in reversed(tips_by_scan_time.items())
        for row in demo.listing_rows(*scan)
    ]
    export_backlog(
        warehouse, make_df(spark, REF_SCANS, ref_scans * 2), demo.history(spark)[1]
    )
    assert collect_tables(warehouse) == collect_tables(sequential_store)


def test_new_snapshots_skip_ids_of_orphaned_branch_rows_and_require_registered_repo(
    spark, store
):
    orphan_df = make_df(spark, BRANCHES, [("gone", 41, "refs/heads/main", "A")])
    store.commit(
        [
            Change("append", REPOS, make_df(spark, REPOS, [("fork",)])),
            Change("append", BRANCHES, orphan_df),
        ]
    )
    new_snapshots_df = loading.snapshot_branches(
        store, demo.make_history_with_fork(spark)[0], RUN_TIME
    )
    assert collect_sorted(new_snapshots_df) == [
        ("fork", 42, parse_ts("2024-03-15 02:00"))
    ]
    assert (
        collect_sorted(store.read(REJECTS), "repo_name", "reason")
        == [("demo", "unregistered_repo")] * 3
    )


def test_insert_rejects_duplicate_keys_and_leaves_existing_rows_unchanged(
    spark, warehouse
):
    existing_rows = collect_tables(warehouse, [RELEASES])["releases"]
    incoming = validate_releases(
        *demo.history(spark, {"refs/tags/app@1.0": "A", "refs/tags/new@1": "A"})
    )
    loading.insert_releases(warehouse, incoming)
    assert collect_sorted(warehouse.read(REJECTS)) == [
        ("demo", "release", "refs/tags/app@1.0", "duplicate_key")
    ]
    assert collect_sorted(warehouse.read(RELEASES)) == [
        *existing_rows,
        ("demo", "refs/tags/new@1", parse_ts("2023-01-10 09:00"), "A", "A"),
    ]


def test_attribution_refresh_matches_full_recompute(spark, store, tmp_path):
    refresh_attribution(store, *demo.history(spark))
    changes_df = refresh_attribution(store, *demo.history(spark, RETAGGED_TIPS))
    expected_kinds = {
        "A": "retimed",
        "B": "reassigned",
        "F": "withdrawn",
        "G": "withdrawn",
        "I": "released",
    }
    assert (
        dict(collect_sorted(changes_df, "commit_hash", "change_kind")) == expected_kinds
    )
    assert refresh_attribution(store, *demo.history(spark, RETAGGED_TIPS)).isEmpty()
    fresh_store = Store(spark, str(tmp_path / "fresh"))
    refresh_attribution(fresh_store, *demo.history(spark, RETAGGED_TIPS))
    assert collect_tables(store, [ATTRIBUTION]) == collect_tables(
        fresh_store, [ATTRIBUTION]
    )
