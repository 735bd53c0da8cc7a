"""Validate sketches against exact results and backtest models on outcomes after the training period."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from leadline.functions.times import timestamp_ntz_lit
from leadline.models import branch_idle, clusters, forecast, release_chance
from leadline.plans import history, predictions, reports
from leadline.plans.common_sql import LEAD_DAYS
from leadline.schemas import BRANCHES, COMMITS, RELEASES, SNAPSHOTS
from leadline.sources.tables import read_table, read_tables
from tests.helpers import parse_ts, make_df, sort_rows, collect_sorted
from tests.odd_tables import write_tables
from tests.sql_check import run_sql

COMMIT_LABELS_SQL = (
    f"SELECT *, coalesce({LEAD_DAYS} <= 30, false) AS outcome FROM commits"
)

BRANCH_LABELS_SQL = """
WITH timeline AS (
    SELECT repo_name, snapshot_id, row_number() OVER (PARTITION BY repo_name ORDER BY snapshot_id DESC) AS back
    FROM snapshots SEMI JOIN branches USING (repo_name, snapshot_id)),
tips AS (SELECT * FROM branches JOIN timeline USING (repo_name, snapshot_id))
SELECT *,
    (repo_name, branch_name, commit_hash, back - 1) IN (SELECT (repo_name, branch_name, commit_hash, back) FROM tips)
    AS outcome
FROM tips
"""


@pytest.fixture(params=["large", "odd"])
def folder(request, data_root, odd_folder) -> str:
    return str(data_root / "sf0.1" if request.param == "large" else odd_folder)


def collect_sql_rows(sql: str, folder: str) -> list[tuple]:
    return sort_rows(row.values() for row in run_sql(sql, folder).to_pylist())


def relative_brier_score(rows: list[tuple], base_rate: float) -> float:
    """Return the Brier score relative to a baseline that always predicts the training base rate."""
    outcomes, probabilities = np.array([row[-2:] for row in rows], float).T
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    return np.mean((probabilities - outcomes) ** 2) / np.mean(
        (base_rate - outcomes) ** 2
    )


def shift_times_from_cutoff(df, cutoff: date, *columns: str):
    """Add 40 days to every timestamp in ``columns`` that is on or after ``cutoff``."""
    offsets = {
        name: (col(name) >= timestamp_ntz_lit(cutoff)).cast("int")
        * lit(timedelta(days=40))
        for name in columns
    }
    return df.withColumns(
        {name: col(name) + offset for name, offset in offsets.items()}
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    monthly_sql = f"SELECT date_trunc('month', release_timestamp)::DATE, list({LEAD_DAYS}) FROM commits GROUP BY 1"
    lead_times = {
        month: np.array(lead_days)
        for month, lead_days in collect_sql_rows(monthly_sql, folder)
        if month
    }
    actual = collect_sorted(reports.approx_lead_time_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (month, len(lead_days)) for month, lead_days in lead_times.items()
    ]
    for month, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lead_times[month]
            assert (
                np.mean(lead_times[month] < estimate) - 0.005
                <= quantile
                <= np.mean(lead_times[month] <= estimate) + 0.005
            )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact_counts = collect_sql_rows(
        """
        SELECT period, count(*) AS n, count(DISTINCT commit_hash), count(DISTINCT repo_name)
        FROM commit_log, unnest([strftime(author_ts, '%Y-%m'), strftime(author_ts, '%Y'), 'all']) periods(period)
        WHERE author_ts IS NOT NULL GROUP BY 1
        """,
        folder,
    )
    for actual, expected in zip(
        collect_sorted(history.approx_distinct_commits(spark, folder)),
        exact_counts,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_release_chance_model_beats_base_rate(spark, folder):
    actual = collect_sorted(predictions.release_chance_model(spark, folder))
    scoring_filter = (
        "commit_timestamp >= '2025-01-01' AND commit_timestamp < '2025-04-01'"
    )
    labels = collect_sql_rows(
        f"SELECT repo_name, commit_hash, outcome FROM ({COMMIT_LABELS_SQL}) WHERE {scoring_filter}",
        folder,
    )
    assert [row[:3] for row in actual] == labels
    training_filter = "commit_timestamp < '2024-12-01'"
    [(base_rate,)] = collect_sql_rows(
        f"SELECT avg(outcome::INT) FROM ({COMMIT_LABELS_SQL}) WHERE {training_filter}",
        folder,
    )
    assert relative_brier_score(actual, base_rate) < 0.9 or len(actual) < 100


def test_release_chance_features_do_not_leak_future_data(spark, odd_folder):
    cutoff, (commits_df, releases_df) = date(2024, 9, 1), read_tables(
        spark, str(odd_folder), COMMITS, RELEASES
    )
    shifted_tables = shift_times_from_cutoff(
        commits_df, cutoff, "release_timestamp"
    ), shift_times_from_cutoff(releases_df, cutoff, "release_timestamp")
    original_features, shifted_features = (
        collect_sorted(
            release_chance.build_daily_repo_stats(*tables)
            .where(col("day") <= cutoff)
            .drop("in_time")
        )
        for tables in ((commits_df, releases_df), shifted_tables)
    )
    assert original_features and original_features == shifted_features


def test_branch_idle_model_beats_base_rate(spark, folder):
    actual = collect_sorted(predictions.branch_idle_model(spark, folder))
    columns = "repo_name, branch_name, snapshot_id, outcome"
    labels = collect_sql_rows(
        f"SELECT {columns} FROM ({BRANCH_LABELS_SQL}) WHERE back = 2", folder
    )
    assert [row[:4] for row in actual] == labels
    [(base_rate,)] = collect_sql_rows(
        f"SELECT avg(outcome::INT) FROM ({BRANCH_LABELS_SQL}) WHERE back > 2", folder
    )
    assert relative_brier_score(actual, base_rate) < 0.9 or len(actual) < 100


def test_branch_idle_model_does_not_leak_latest_snapshot(spark, odd_folder, tmp_path):
    snapshots_df, branches_df = read_tables(spark, str(odd_folder), SNAPSHOTS, BRANCHES)
    latest_ids = [
        row[0]
        for row in collect_sql_rows(
            f"SELECT snapshot_id FROM ({BRANCH_LABELS_SQL}) WHERE back = 1", odd_folder
        )
    ]
    modified_hash = when(col("snapshot_id").isin(latest_ids), "moved").otherwise(
        col("commit_hash")
    )
    results = []
    for name, df in {
        "actual": branches_df,
        "altered": branches_df.withColumn("commit_hash", modified_hash),
    }.items():
        observations_df = branch_idle.build_branch_observations(snapshots_df, df)
        branch_idle.train(observations_df, str(tmp_path / name))
        results.append(
            collect_sorted(
                branch_idle.score(observations_df, str(tmp_path / name)).drop(
                    "stays_idle"
                )
            )
        )
    assert results[0] and results[0] == results[1]


def test_branch_observations_are_independent_of_slicing(spark, odd_folder):
    tables = read_tables(spark, str(odd_folder), SNAPSHOTS, BRANCHES)
    assert collect_sorted(
        branch_idle.build_branch_observations(*tables, 2)
    ) == collect_sorted(branch_idle.build_branch_observations(*tables))


def test_forecast_beats_naive_baselines(spark, folder):
    monthly_sql = "SELECT repo_name, date_trunc('month', release_timestamp)::DATE, count(*) FROM commits GROUP BY 1, 2"
    counts = {
        (repo, month): count
        for repo, month, count in collect_sql_rows(monthly_sql, folder)
        if month
    }
    active_repos = {
        repo for repo, month in counts if date(2024, 3, 1) <= month < date(2025, 3, 1)
    }
    keys = sorted(
        (repo, date(2025, month, 1)) for repo in active_repos for month in (3, 4, 5)
    )
    forecast_rows = collect_sorted(predictions.released_commits_forecast(spark, folder))
    assert [row[:3] for row in forecast_rows] == [
        (*key, counts.get(key, 0)) for key in keys
    ]
    assert all(0 <= row[3] < float("inf") for row in forecast_rows)

    def squared_log_error(predicted: list[float]) -> float:
        return np.sum(
            (np.log1p(predicted) - np.log1p([row[2] for row in forecast_rows])) ** 2
        )

    baseline_error = min(
        squared_log_error(
            [counts.get((repo, date(2025, 2, 1)), 0) for repo, _ in keys]
        ),
        squared_log_error([0] * len(keys)),
    )
    assert (
        squared_log_error([row[3] for row in forecast_rows]) < 0.8 * baseline_error
        or len(active_repos) < 100
    )


def test_forecast_does_not_leak_future_data(spark, odd_folder):
    cutoff = date(2025, 3, 1)
    commits_df = read_table(spark, str(odd_folder), COMMITS)
    original_forecast, shifted_forecast = (
        collect_sorted(
            forecast.forecast_released_commits(df, cutoff).drop("actual_commits")
        )
        for df in (
            commits_df,
            shift_times_from_cutoff(commits_df, cutoff, *COMMITS.values),
        )
    )
    assert original_forecast and original_forecast == shifted_forecast


def test_clusters_are_compact_converged_and_deterministic(spark, folder):
    actual = collect_sorted(predictions.repo_delivery_clusters(spark, folder))
    features_sql = f"""
        SELECT repo_name, count(*), avg((release_timestamp IS NULL)::INT),
            count(DISTINCT release_timestamp) AS deliveries,
            avg({LEAD_DAYS})
        FROM commits GROUP BY 1 HAVING deliveries > 0
    """
    assert [row[:5] for row in actual] == [
        pytest.approx(row) for row in collect_sql_rows(features_sql, folder)
    ]
    num_commits, unreleased_ratio, num_deliveries, mean_lead_days, cluster_ids = (
        np.array([row[1:] for row in actual]).T
    )
    points = np.column_stack(
        [
            np.log1p(num_commits),
            unreleased_ratio,
            np.log1p(num_deliveries),
            np.log1p(mean_lead_days.clip(0)),
        ]
    )
    points = (points - points.mean(0)) / points.std(0)
    assert set(cluster_ids) == {0, 1, 2, 3}
    distances = np.stack(
        [((points - points[cluster_ids == k].mean(0)) ** 2).sum(1) for k in range(4)]
    )
    assert np.mean(distances.argmin(0) == cluster_ids) >= 0.95
    assert (
        np.choose(cluster_ids.astype(int), distances).sum() <= 0.45 * (points**2).sum()
    )
    assert collect_sorted(predictions.repo_delivery_clusters(spark, folder)) == actual


def test_identical_repositories_share_one_cluster(spark):
    commits_df = make_df(
        spark,
        COMMITS,
        [(name, "c", parse_ts("2024-01-01"), parse_ts("2024-01-02")) for name in "abc"],
    )
    assert collect_sorted(clusters.cluster_repos_by_delivery(commits_df)) == [
        (name, 1, 0.0, 1, 1.0, 0) for name in "abc"
    ]


def test_empty_warehouse_returns_no_predictions(spark, tmp_path):
    folder = str(write_tables(tmp_path, {}))
    assert predictions.release_chance_model(spark, folder).isEmpty()
    assert predictions.branch_idle_model(spark, folder).isEmpty()
    assert predictions.released_commits_forecast(spark, folder).isEmpty()
    assert predictions.repo_delivery_clusters(spark, folder).isEmpty()
