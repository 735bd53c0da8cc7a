"""A sample history of eleven commits, small enough to compute expected results by hand.

    A - B - C - E - F - G - H   main
         \\     /|\\
          - D -  | I - J        feature/open
                 K              reachable only from a pull ref and a pre-release tag
"""

from pyspark.sql import DataFrame, SparkSession

from leadline.schemas import COMMIT_LOG, REFS
from tests.helpers import parse_ts, make_df

COMMITS = {
    "A": ("2023-01-10 09:00:00", ""),
    "B": ("2023-01-20 23:59:45", "A"),
    "C": ("2023-12-30 10:00:00", "B"),
    "D": ("2024-01-02 10:00:00", "B"),
    "E": ("2024-01-05 00:01:00", "CD"),
    "F": ("2024-03-13 12:00:00", "E"),
    "G": ("2024-03-10 08:00:00", "F"),
    "H": ("2024-03-12 09:00:00", "G"),
    "I": ("2024-02-01 09:00:00", "E"),
    "J": ("2024-02-02 09:00:00", "I"),
    "K": ("2024-02-03 09:00:00", "E"),
}

TIPS = {
    "refs/tags/app@1.0": "B",
    "refs/tags/app@1.1": "E",
    "refs/tags/lib@2.0": "E",
    "refs/tags/app@1.2": "G",
    "refs/heads/feature/merged": "D",
    "refs/heads/feature/open": "J",
    "refs/heads/main": "H",
    "refs/tags/app@1.2-rc1": "K",
    "refs/pull/1/head": "K",
}


def commit_rows(commits: dict = COMMITS, repo: str = "demo") -> list[tuple]:
    return [
        (repo, name, ts and parse_ts(ts), list(parents))
        for name, (ts, parents) in commits.items()
    ]


def ref_rows(tips: dict = TIPS, repo: str = "demo") -> list[tuple]:
    return [(repo, name, commit or "tree", commit) for name, commit in tips.items()]


def listing_rows(scanned_at: str, tips: dict = TIPS, repo: str = "demo") -> list[tuple]:
    return [(repo, parse_ts(scanned_at), *row[1:]) for row in ref_rows(tips, repo)]


def history(
    spark: SparkSession, tips: dict = TIPS, commits: dict = COMMITS
) -> tuple[DataFrame, DataFrame]:
    return make_df(spark, REFS, ref_rows(tips)), make_df(
        spark, COMMIT_LOG, commit_rows(commits)
    )


def make_history_with_fork(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build the sample history plus a fork that has the same commits and branches but no tags."""
    branches = {
        name: commit for name, commit in TIPS.items() if name.startswith("refs/heads/")
    }
    refs = make_df(spark, REFS, ref_rows() + ref_rows(branches, "fork"))
    return refs, make_df(spark, COMMIT_LOG, commit_rows() + commit_rows(repo="fork"))
