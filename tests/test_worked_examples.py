"""Test queries against hand-calculated results, using boundary and edge-case input rows.

All Git objects and the identities in them are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from leadline.cli import QUERIES
from tests import demo
from tests.helpers import parse_ts, sort_rows, collect_sorted
from tests.odd_tables import write_tables


class Example(NamedTuple):
    tables: dict[str, list[tuple]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def released_commit_rows(
    release_date: str, *lead_times: int, repo: str = "r"
) -> list[tuple]:
    return [
        (
            repo,
            f"{release_date}/{i}",
            parse_ts(release_date) - timedelta(days=lead_days),
            parse_ts(release_date),
        )
        for i, lead_days in enumerate(lead_times)
    ]


def unreleased_commit_rows(*ages: int, repo: str = "r") -> list[tuple]:
    return [
        (repo, f"w{i}", parse_ts("2025-06-15") - timedelta(days=age_days), None)
        for i, age_days in enumerate(ages)
    ]


def release_rows(timestamps_by_tag: dict[str, str]) -> list[tuple]:
    return [
        ("r", f"refs/tags/{tag}", parse_ts(timestamp), "c", "o")
        for tag, timestamp in timestamps_by_tag.items()
    ]


# Snapshot 2 is empty. fix/1 is deleted in snapshot 4 and recreated in 5; main moves from A to C and back.
SNAPSHOT_TIPS = {
    1: {"main": "A", "fix/1": "B"},
    3: {"main": "C", "fix/1": "B"},
    4: {"main": "A"},
    5: {"main": "A", "fix/1": "B", "Fix/1": "C", "new": "Z"},
    9: {"orphan": "Z"},
}
WAREHOUSE = {
    "repos": [("r",), ("never",)],
    "snapshots": [
        ("r", snapshot_id, parse_ts(f"2025-05-{day:02}"))
        for snapshot_id, day in enumerate([1, 1, 4, 8, 16], start=1)
    ],
    "branches": [
        ("r", snapshot_id, f"refs/heads/{branch}", tip)
        for snapshot_id, tips in SNAPSHOT_TIPS.items()
        for branch, tip in tips.items()
    ],
    "commits": [
        ("r", "A", parse_ts("2025-02-15 23:59"), parse_ts("2025-05-08")),
        ("r", "B", parse_ts("2025-02-15"), None),
        ("r", "C", parse_ts("2025-02-16"), None),
        ("fork", "Z", parse_ts("2020-01-01"), None),
    ],
}
EDGE_CASE_TIPS = {
    "refs/tags/@1": "E",
    "refs/tags/v1.2": "E",
    "refs/tags/k@": "A",
    "refs/tags/a@1": "Z",
}
EDGE_CASE_TIPS |= {"refs/heads/k@1": None, "refs/pull/1": "K"}
HISTORY = {"refs": 2 * demo.ref_rows(EDGE_CASE_TIPS), "commit_log": demo.commit_rows()}

EXAMPLES = {
    "lead_time_percentiles": Example(
        {
            "commits": released_commit_rows(
                "2025-03-31", -3, 1, 1, 2, 3, 4, 5, 6, 7, 100
            )
            + released_commit_rows("2025-04-01", 9)
        },
        "quarter_start commit_count min_days p50_days p90_days p99_days max_days",
        [
            (date(2025, 1, 1), 10, -3, 3, 7, 100, 100),
            (date(2025, 4, 1), 1, 9, 9, 9, 9, 9),
        ],
    ),
    "lead_time_rollup": Example(
        {
            "commits": released_commit_rows("2024-12-31", -1, -2)
            + released_commit_rows("2025-01-01", 7)
            + released_commit_rows("2025-01-01", 8, repo="f")
        },
        "level repo_name release_year commit_count distinct_commits within_week average_lead_time",
        [
            ("repo_year", "r", 2024, 2, 2, 0, -1),
            ("repo_year", "r", 2025, 1, 1, 1, 7),
            ("repo_year", "f", 2025, 1, 1, 0, 8),
            ("repo", "r", None, 3, 3, 1, 1),
            ("repo", "f", None, 1, 1, 0, 8),
            ("year", None, 2024, 2, 2, 0, -1),
            ("year", None, 2025, 2, 1, 1, 7),
            ("all", None, None, 4, 3, 1, 3),
        ],
    ),
    "lead_time_rolling": Example(
        {
            "commits": released_commit_rows("2024-04-01", 1, 2)
            + released_commit_rows("2024-06-30", 9)
            + unreleased_commit_rows(3)
        },
        "month_start commit_count mean_lead_days prior_commit_count prior_mean_lead_days",
        [
            (date(2024, 6, 1), 3, 4.0, 0, None),
            (date(2024, 7, 1), 1, 9.0, 0, None),
            (date(2024, 9, 1), 0, None, 0, None),
            (date(2025, 5, 1), 0, None, 2, 1.5),
            (date(2025, 6, 1), 0, None, 3, 4.0),
        ],
        "month(month_start) IN (5, 6, 7, 9)",
    ),
    "lead_time_trend": Example(
        {
            "commits": [
                *released_commit_rows("2025-01-01", 0, 2),
                *released_commit_rows("2025-01-02", 3),
                *released_commit_rows("2025-01-04", 7),
            ]
            + [
                *released_commit_rows("2025-01-01", 1, repo="two"),
                *released_commit_rows("2025-01-02", 5, repo="two"),
            ]
        },
        "repo_name commit_count release_days days_per_year fitted_lead_days",
        [("r", 4, 3, 730.0, 7.0)],
    ),
    "lead_time_anomalies": Example(
        {
            "commits": released_commit_rows("2025-01-01", 4, 5, *[10] * 16, 15, 16)
            + released_commit_rows("2025-01-01", *[1] * 18, 900, repo="only nineteen")
        },
        "repo_name lead_days median_days spread_days direction",
        [("r", 4, 10, 0, "low"), ("r", 16, 10, 0, "high")],
    ),
    "unreleased_backlog_by_month": Example(
        {
            "commits": released_commit_rows("2024-07-01", 1, 400, -31)
            + unreleased_commit_rows(2000)
        },
        "month_start entered shipped backlog",
        [
            (date(2024, 6, 1), 1, 0, 3),
            (date(2024, 7, 1), 0, 2, 1),
            (date(2024, 8, 1), 1, 1, 1),
        ],
        "month_start < '2024-09-01'",
    ),
    "unreleased_commit_aging": Example(
        {
            "commits": unreleased_commit_rows(-1, 0, 7, 7, 8, 30, 90, 91, 365, 366)
            + released_commit_rows("2025-01-01", 1)
        },
        "age_band commit_count oldest_age_days oldest_commit share",
        [
            ("future", 1, -1, "w0", 0.1),
            ("0-7", 3, 7, "w2", 0.3),
            ("8-30", 2, 30, "w5", 0.2),
            ("31-90", 1, 90, "w6", 0.1),
            ("91-365", 2, 365, "w8", 0.2),
            ("older", 1, 366, "w9", 0.1),
        ],
    ),
    # Of four commits, one is released immediately, one is censored after three days, then one of the other two is released.
    "time_to_release_survival": Example(
        {
            "commits": released_commit_rows("2025-01-01", -2, 7)
            + unreleased_commit_rows(3, 0)
            + released_commit_rows("2025-06-15", 40)
        },
        "horizon_days released at_risk released_share",
        [
            (1, 1, 3, 0.25),
            (7, 2, 1, 0.625),
            (30, 2, 1, 0.625),
            (90, 2, 0, 0.625),
            (365, 2, 0, 0.625),
        ],
    ),
    "release_cadence": Example(
        {
            "releases": release_rows(
                {"a@1": "2024-12-30", "a@2": "2025-01-02", "a@3": "2025-01-06"}
            )
            + release_rows({"b@2": "2025-01-02 23:59"})
        },
        "release_year release_count release_days mean_gap_days longest_gap_days",
        [(2024, 1, 1, None, None), (2025, 3, 2, 3.5, 4)],
    ),
    # a@1.0.1 follows a@1.0.0 by exactly 336 hours; a@1.0.2 misses the patch window by one minute.
    "patch_release_rate": Example(
        {
            "releases": release_rows(
                {
                    "a@1.0.0": "2024-12-25",
                    "a@1.0.1": "2025-01-08",
                    "a@1.0.2": "2025-01-22 00:01",
                }
            )
            + release_rows(
                {
                    "a@1.0.3": "2025-01-22 00:01",
                    "a@1.1.0": "2025-01-09",
                    "a@1.0": "2025-01-09",
                }
            )
        },
        "release_year release_count patched_count patch_rate",
        [(2024, 1, 1, 1.0), (2025, 4, 0, 0.0)],
    ),
    "package_latest_release": Example(
        {
            "releases": release_rows(
                {"a@1.10": "2025-01-01", "a@1.9": "2025-02-01", "a@1.2": "2025-02-01"}
            )
            + release_rows({"@s/a@1.02": "2025-01-02", "@s/a@1.2": "2025-01-01"})
            + release_rows({"@1.2.0": "2025-01-01", "@1.2": "2025-01-01"})
        },
        "package release_count highest_version latest_version",
        [
            ("a", 3, "1.10", "1.9"),
            ("@s/a", 2, "1.2", "1.02"),
            ("", 2, "1.2.0", "1.2.0"),
        ],
    ),
    "release_tag_drift": Example(
        {
            "releases": release_rows(dict.fromkeys("abcde", "2025-01-01"))
            + [("unlisted", "x", parse_ts("2025-01-01"), "c", "o")],
            "refs": [
                ("r", f"refs/tags/{tag}", *object_ids)
                for tag, *object_ids in ["aoc", "bpc", "cpd", ("d", "o", None), "Eoc"]
            ],
        },
        "release_name drift current_commit",
        [
            ("refs/tags/b", "recreated", "c"),
            ("refs/tags/c", "moved", "d"),
            ("refs/tags/d", "moved", None),
            ("refs/tags/e", "deleted", None),
        ],
    ),
    "branch_churn": Example(
        WAREHOUSE,
        "snapshot_id previous_snapshot_id created moved unchanged deleted",
        [
            (1, None, 2, 0, 0, 0),
            (3, 1, 0, 1, 1, 0),
            (4, 3, 0, 1, 0, 1),
            (5, 4, 3, 0, 1, 0),
        ],
    ),
    "branch_tip_history": Example(
        WAREHOUSE,
        "commit_hash first_snapshot_id last_snapshot_id snapshot_count valid_to",
        [
            ("A", 1, 1, 1, parse_ts("2025-05-04")),
            ("A", 4, 5, 2, None),
            ("B", 1, 3, 2, parse_ts("2025-05-08")),
            ("B", 5, 5, 1, None),
        ],
        "commit_hash IN ('A', 'B')",
    ),
    "branch_lifetimes": Example(
        WAREHOUSE,
        "branch_prefix open_lives ended_lives mean_days longest_days",
        [("", 2, 0, None, None), ("fix", 1, 1, 7.0, 7), ("Fix", 1, 0, None, None)],
    ),
    # Two branch tips have been idle for exactly 90 days, and a third for 89.
    "stale_branches": Example(
        WAREHOUSE,
        "branch_name snapshot_id idle_days tip_released stale_rank",
        [("refs/heads/fix/1", 5, 90, False, 1), ("refs/heads/main", 5, 90, True, 2)],
    ),
    "branch_status_at_snapshot": Example(
        WAREHOUSE,
        "snapshot_id released_then released_later unreleased unknown_tips mean_wait_days",
        [
            (1, 0, 1, 1, 0, 7.0),
            (2, 0, 0, 0, 0, None),
            (3, 0, 0, 2, 0, None),
            (4, 1, 0, 0, 0, None),
            (5, 1, 0, 2, 1, None),
        ],
    ),
    "branch_tip_status": Example(
        WAREHOUSE,
        "snapshot_id commit_hash tip_released",
        [
            (1, "A", True),
            (1, "B", False),
            (5, "A", True),
            (5, "B", False),
            (5, "C", False),
        ],
        "snapshot_id IN (1, 5, 9)",
    ),
    # The latest snapshot is exactly 30 days old.
    "snapshot_health": Example(
        WAREHOUSE,
        "repo_name snapshot_count empty_snapshots longest_gap_minutes unknown_tips overdue",
        [("r", 5, 1, 8 * 1440, 1, False), ("never", 0, 0, None, 0, True)],
    ),
    "repo_scorecard": Example(
        WAREHOUSE
        | {
            "repos": [("r",), ("a",), ("b",), ("late",)],
            "releases": release_rows({"@1": "2024-06-14 23:59", "@2": "2024-06-15"}),
            "commits": [
                *WAREHOUSE["commits"],
                *released_commit_rows("2024-06-15", 1, 2, repo="a"),
            ]
            + [
                *released_commit_rows("2025-06-14", 1, repo="b"),
                *released_commit_rows("2025-06-15", 0, repo="late"),
            ],
        },
        "repo_name release_count released_commits average_lead_time unreleased_commits unreleased_branches lead_rank",
        [
            ("a", 0, 2, 1, 0, 0, 1),
            ("b", 0, 1, 1, 0, 0, 1),
            ("r", 1, 1, 82, 2, 2, 3),
            ("late", 0, 0, None, 0, 0, None),
        ],
    ),
    "history_quality": Example(
        {
            "commit_log": demo.commit_rows(
                {"A": ("2025-06-15 02:00:01", ""), "B": ("2025-06-15 02:00", "AA")}
            )
            + 3 * demo.commit_rows({"C": (None, "BZ")})
            + demo.commit_rows({"Z": (None, "")}, "fork")
        },
        "commit_count repeated_rows initial_commits merge_commits undated_commits future_commits shallow_commits "
        "backdated_commits",
        [(3, 2, 1, 1, 1, 1, 1, 1), (1, 0, 1, 0, 1, 0, 0, 0)],
    ),
    "fork_families": Example(
        {
            "commit_log": [
                (repo, commit, None, ["1"])
                for repo, commit in "a1 a1 a2 b2 b3 C3 d4".split()
            ]
        },
        "repo_name family family_size family_commits own_commits",
        [
            ("a", "C", 3, 3, 1),
            ("b", "C", 3, 3, 0),
            ("C", "C", 3, 3, 0),
            ("d", "d", 1, 1, 1),
        ],
    ),
    "stored_release_audit": Example(
        {
            "releases": release_rows({"@1": "2025-02-01", "@2": "2025-03-01"}),
            "commits_parent_child": [("r", *edge) for edge in ["cg", "gl", "le", "em"]],
            "commits": [
                (
                    "r",
                    commit,
                    parse_ts("2024-01-01"),
                    month and parse_ts(f"2025-0{month}-01"),
                )
                for commit, month in {
                    "c": 2,
                    "l": 3,
                    "e": 1,
                    "m": None,
                    "u": 2,
                    "n": None,
                }.items()
            ],
        },
        "commit_hash finding",
        [("l", "later"), ("e", "earlier"), ("m", "missing"), ("u", "unsupported")],
    ),
    "annotated_tag_peel": Example(
        {
            "git_objects": [
                (
                    "r",
                    "c",
                    "commit",
                    "tree t\nauthor Pat <pat@example.invalid> 100 +0900\n\nWork\n",
                ),
                (
                    "r",
                    "inner",
                    "tag",
                    "object c\ntag a@1\ntagger Pat <pat@example.invalid> 40 -0500\n\nobject x\n",
                ),
                (
                    "r",
                    "outer",
                    "tag",
                    "object inner\ntag b@1\n\ntagger Pat <pat@example.invalid> 1 +0000\n",
                ),
                (
                    "r",
                    "lost",
                    "tag",
                    "object x\ntag c@1\ntagger Pat <pat@example.invalid> 60 +0000\n",
                ),
            ]
        },
        "tag_name target_id target_type tag_depth tagged_at lag_seconds",
        [
            ("a@1", "c", "commit", 1, parse_ts("1970-01-01 00:00:40"), -60),
            ("b@1", "c", "commit", 2, None, None),
            ("c@1", "x", None, 1, parse_ts("1970-01-01 00:01"), None),
        ],
    ),
    "release_history_size": Example(
        {
            "refs": demo.ref_rows(),
            "commit_log": demo.commit_rows(demo.COMMITS | {"C": (None, "BZ")}),
        },
        "release_name history_size",
        [
            ("refs/tags/app@1.0", 2),
            ("refs/tags/app@1.1", 5),
            ("refs/tags/lib@2.0", 5),
            ("refs/tags/app@1.2", 7),
        ],
    ),
    "refs_by_date": Example(
        HISTORY,
        "ref_name date_rank",
        [
            ("refs/tags/k@", 1),
            ("refs/tags/@1", 2),
            ("refs/tags/v1.2", 3),
            ("refs/tags/a@1", 4),
            ("refs/heads/k@1", 1),
        ],
    ),
    "ref_classification": Example(
        HISTORY,
        "ref_name ref_kind commit_known",
        [
            ("refs/tags/@1", "release", True),
            ("refs/tags/a@1", "release", False),
            ("refs/tags/v1.2", "tag", True),
            ("refs/tags/k@", "tag", True),
            ("refs/heads/k@1", "branch", False),
            ("refs/pull/1", "other", True),
        ],
    ),
    "release_rows": Example(
        {
            "refs": demo.ref_rows(
                {"refs/tags/@1": "W", "refs/tags/@2": "S", "refs/tags/@3": "U"}
            ),
            "commit_log": demo.commit_rows(
                {
                    "W": ("2024-12-31 22:59:29.999", ""),
                    "S": ("2024-07-01 22:59:29.998", ""),
                    "U": (None, ""),
                }
            ),
        },
        "commit_hash release_timestamp",
        [("W", parse_ts("2025-01-01")), ("S", parse_ts("2024-07-02 00:59"))],
    ),
    "release_batch_size": Example(
        {
            "commits": [
                ("r", commit, parse_ts("2025-01-01"), parse_ts("2025-01-03"))
                for commit in "ab"
            ],
            "commits_parent_child": [("r", *edge) for edge in ["ax", "ax", "bx", "by"]],
            "releases": release_rows({"b@1": "2025-01-03", "B@1": "2025-01-03"}),
        },
        "commit_count merge_commits longest_lead_days tag_count release_name",
        [(2, 1, 2, 2, "refs/tags/B@1")],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Yield result futures by query name. Queries run concurrently because small queries leave most cores idle."""

    def run_query(name: str, data_dir) -> list[tuple]:
        example = EXAMPLES[name]
        result_df = QUERIES[name](spark, str(write_tables(data_dir, example.tables)))
        return collect_sorted(result_df.where(example.where), *example.columns.split())

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(EXAMPLES[name].expected)
    ]
    assert answers[name].result() == expected
