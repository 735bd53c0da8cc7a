"""Tests for the physical plan properties that determine performance at scale."""

from datetime import date

import pytest

from leadline.operators.joins import HOT_KEY_ROWS_SETTING
from leadline.plans import history, reports


@pytest.fixture
def plan_of(spark, data_root, configure, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(query, **kwargs) -> str:
        query(spark, str(data_root / "sf0.001"), **kwargs).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [history.release_attribution, history.commit_range, reports.stored_release_audit],
)
def test_small_repo_traversal_uses_one_shuffle_and_one_sort(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Join")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize(
    "query", [reports.lead_time_by_month, reports.package_latest_release]
)
def test_simple_aggregates_use_partial_aggregation_before_single_shuffle(
    plan_of, query
):
    plan = plan_of(query)
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_"
    )


def test_ref_prefix_filter_is_pushed_down(plan_of):
    assert "StringStartsWith(ref_name,refs/tags/)" in plan_of(
        history.release_attribution
    )


def test_filtered_report_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(
        reports.released_commits_trailing_year,
        as_of=date(2024, 3, 15),
        repo_name="demo",
    )
    assert (
        "EqualTo(repo_name,demo), GreaterThanOrEqual(release_timestamp,2023-03-01T00:00)"
        in plan
    )
    assert "commit_hash" not in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.active_branch_count,
        reports.released_commits_trailing_year,
        reports.lead_time_rolling,
        reports.patch_release_rate,
        reports.repo_scorecard,
        history.fork_overlap,
    ],
)
def test_reports_avoid_python_udfs_nested_loop_joins_and_single_partition(
    plan_of, query
):
    plan = plan_of(query)
    assert not [
        node
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian", "SinglePartition")
        if node in plan
    ]


@pytest.mark.parametrize(
    "query", [reports.active_branch_count, reports.branch_status_at_snapshot]
)
def test_nested_salted_joins_scan_large_side_once(plan_of, configure, query):
    configure(HOT_KEY_ROWS_SETTING, 1)
    configure("spark.sql.shuffle.partitions", 500)
    plan = plan_of(query)
    assert "_salt" in plan and plan.count("/branches.parquet") == 1


def test_commits_per_root_does_not_rescan_commit_log_after_traversal(plan_of):
    assert "commit_log" not in plan_of(history.commits_per_root)
