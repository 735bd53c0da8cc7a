"""Tests for the standard reports on the demo warehouse, using hand-computed expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from leadline.functions.times import shift_month, utc_now
from leadline.reports import delivery
from leadline.schemas import BRANCHES, COMMITS, REPO_CHANGES, REPOS, SNAPSHOTS
from leadline.sources.store import Change, Store
from leadline.warehouse import publishing
from leadline.warehouse.catalog import register_tables_and_views
from leadline.warehouse.export import export_history
from tests import demo
from tests.helpers import parse_ts, make_df, collect_sorted


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    export_history(store, *demo.make_history_with_fork(spark), parse_ts("2024-03-15"))
    return store


def test_branch_counts(warehouse):
    tables = warehouse.read_all(SNAPSHOTS, BRANCHES, COMMITS)
    assert collect_sorted(delivery.active_branch_count(*tables)) == [
        ("demo", 1, 1),
        ("fork", 2, 0),
    ]
    assert collect_sorted(delivery.inactive_branch_count(*tables)) == [
        ("demo", 1, 2),
        ("fork", 2, 3),
    ]


@pytest.mark.parametrize(
    ("repo_name", "snapshot_id", "expected"),
    [
        ("demo", None, ("demo", 1, 2)),
        (None, 2, ("fork", 2, 3)),
        ("demo", 1, ("demo", 1, 2)),
        ("demo", 2, ("demo", 2, 0)),
        ("", None, ("", None, 0)),
        (None, 0, (None, 0, 0)),
    ],
)
def test_filtered_branch_count_always_returns_a_row(
    warehouse, repo_name, snapshot_id, expected
):
    tables = warehouse.read_all(SNAPSHOTS, BRANCHES, COMMITS)
    assert collect_sorted(
        delivery.inactive_branch_count(*tables, repo_name, snapshot_id)
    ) == [expected]


def test_unreleased_commit_count(warehouse):
    tables = warehouse.read_all(REPOS, COMMITS)
    assert collect_sorted(delivery.unreleased_commit_count(*tables)) == [
        ("demo", 3),
        ("fork", 10),
    ]
    assert collect_sorted(delivery.unreleased_commit_count(*tables, "Demo")) == [
        ("Demo", 0)
    ]


def test_lead_time_groups_by_calendar_month_across_years(warehouse):
    assert collect_sorted(delivery.lead_time_by_month(warehouse.read(COMMITS))) == [
        ("demo", 1, 5, 4),
        ("demo", 3, 2, -1),
    ]
    assert delivery.lead_time_by_month(warehouse.read(COMMITS), "fork").isEmpty()


@pytest.mark.parametrize(
    ("as_of", "months_after"), [(date(2024, 3, 15), 1), (date(2024, 3, 1), 0)]
)
def test_trailing_year_keeps_empty_months(warehouse, as_of, months_after):
    args = (*warehouse.read_all(REPOS, COMMITS), as_of, "demo")
    counts = collect_sorted(delivery.released_commits_trailing_year(*args))
    assert counts[0] == ("demo", date(2023, 3, 1), "March 2023", 0)
    assert [row[3] for row in counts] == [0] * 10 + [3, 0, 2] + [0] * months_after
    means = [row[3] for row in collect_sorted(delivery.lead_time_trailing_year(*args))]
    assert means == [None] * 10 + [3, None, -1] + [None] * months_after


def test_trailing_year_ends_today_by_default(warehouse):
    date_before = utc_now().date()
    first_month = collect_sorted(
        delivery.released_commits_trailing_year(*warehouse.read_all(REPOS, COMMITS))
    )[0][1]
    assert first_month in {
        shift_month(today, -12) for today in (date_before, utc_now().date())
    }


def test_republishing_overwrites_reports_for_spark_and_pyarrow_readers(
    spark, warehouse, tmp_path
):
    publishing.publish_reports(warehouse, str(tmp_path), date(2020, 1, 1))
    publishing.publish_reports(warehouse, str(tmp_path), date(2024, 3, 15))
    expected_df = delivery.released_commits_trailing_year(
        *warehouse.read_all(REPOS, COMMITS), date(2024, 3, 15)
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "released_commits"))
    ) == collect_sorted(expected_df)
    assert pq.read_table(tmp_path / "released_commits").num_rows == 2 * 14
    assert collect_sorted(publishing.summarize_reports(warehouse, str(tmp_path))) == [
        ("demo", 1, 2, 3, 7, 5, 2),
        ("fork", 0, 3, 10, 0, 0, None),
    ]


def test_only_registered_repos_are_published(spark, warehouse, store, tmp_path):
    store.adopt(warehouse, SNAPSHOTS, BRANCHES, COMMITS)
    store.commit([Change("append", REPOS, make_df(spark, REPOS, [("fork",)]))])
    publishing.publish_reports(store, str(tmp_path / "out"), date(2024, 3, 15))
    published_repos = [
        pq.read_table(report)["repo_name"].to_pylist()
        for report in (tmp_path / "out").iterdir()
    ]
    assert len(published_repos) == 5 and set().union(*published_repos) == {"fork"}
