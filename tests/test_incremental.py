"""Tests that incremental loads, which skip already processed files, repositories and history, match full loads."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from leadline.history.attribution import attribute_commits
from leadline.schemas import (
    COMMIT_EDGES,
    COMMIT_LOG,
    COMMITS,
    REFS,
    RELEASES,
    REPO_CHANGES,
)
from leadline.sources.store import Change, Store
from leadline.warehouse import incremental
from tests import demo, graphs
from tests.helpers import parse_ts, make_df, sort_rows, collect_sorted


def make_history_with_unchanged_fork(spark, tips: dict, commits: dict) -> tuple:
    refs = make_df(spark, REFS, demo.ref_rows(tips) + demo.ref_rows(repo="fork"))
    return refs, make_df(
        spark, COMMIT_LOG, demo.commit_rows(commits) + demo.commit_rows(repo="fork")
    )


class RepoSimulator:
    """Simulate commit batches and ref creations, moves and deletions, tracking the expected result of full loads."""

    def __init__(self, name: str, seed: int):
        self.name, self.rng = name, random.Random(seed)
        self.whole = graphs.make_random_history(
            self.rng, 30, self.rng.choice([2, 4, 12])
        )
        self.times = {
            commit: graphs.random_commit_time(self.rng, position // 2, 0.15)
            for position, commit in enumerate(self.whole)
        }
        self.known, self.tips, self.stored = {}, {}, {}

    def move_on(self, step: int) -> list[tuple]:
        """Advance one step and return its commit batch, which may include late-arriving and redelivered commits."""
        rng = self.rng
        available = list(self.whole)[: 12 + 4 * step]
        delivery_rate = rng.choice([0, 0.5, 0.9, 1]) if step else rng.choice([0.8, 1])
        delivered = [
            commit
            for commit in available
            if rng.random() < (0.05 if commit in self.known else delivery_rate)
        ]
        self.known |= {commit: self.whole[commit] for commit in delivered}
        for _ in range(rng.choice([0, 1, 1, 2, 4]) if step else 7):
            name = rng.choice(
                [f"refs/tags/a@{rng.randrange(6)}", f"refs/heads/b{rng.randrange(3)}"]
            )
            if self.tips.pop(name, None) is None or rng.random() < 0.5:
                self.tips[name] = rng.choice(available)
        self.tips["refs/pull/1"] = "c0"
        self._load_in_full()
        return [
            (self.name, commit, self.times[commit], self.whole[commit])
            for commit in delivered
        ]

    def _load_in_full(self) -> None:
        tips = {name: tip for name, tip in self.tips.items() if tip in self.known}
        release_times = dict.fromkeys(
            graphs.history(
                self.known, *[tip for name, tip in tips.items() if "heads" in name]
            )
        )
        tags = [
            (self.times[tip], tip)
            for name, tip in tips.items()
            if "tags" in name and self.times[tip]
        ]
        for release_ts, tip in sorted(tags, reverse=True):
            release_times |= dict.fromkeys(graphs.history(self.known, tip), release_ts)
        self.stored |= {
            commit: release_ts
            for commit, release_ts in release_times.items()
            if self.times[commit]
        }


def test_incremental_loads_match_full_loads_for_random_changes(spark, store):
    repos = [RepoSimulator(f"repo-{seed}", seed) for seed in range(600)]
    for step in range(5):
        commit_log = make_df(
            spark, COMMIT_LOG, [row for repo in repos for row in repo.move_on(step)]
        )
        refs = make_df(
            spark,
            REFS,
            [row for repo in repos for row in demo.ref_rows(repo.tips, repo.name)],
        )
        store = Store(spark, store.location)
        incremental.load_commits(store, refs, commit_log)
        assert collect_sorted(store.read(COMMITS)) == sort_rows(
            (repo.name, commit, repo.times[commit], release_ts)
            for repo in repos
            for commit, release_ts in repo.stored.items()
        )
    assert collect_sorted(store.read(COMMIT_EDGES)) == sort_rows(
        (repo.name, commit, parent)
        for repo in repos
        for commit in repo.stored
        for parent in set(repo.whole[commit])
    )


def test_load_is_idempotent_but_reprocesses_after_failure_or_time_zone_change(
    spark, store
):
    refs, commit_log = demo.history(spark)
    failing_df = make_df(spark, RELEASES, [("a", "b", None, "c", "d")]).withColumn(
        "commit_hash", raise_error("lost")
    )
    load_plan = incremental.plan_commit_load(store, refs, commit_log)
    with pytest.raises(PySparkException, match="lost"):
        store.commit([*load_plan.changes, Change("append", RELEASES, failing_df)])
    assert collect_sorted(incremental.load_commits(store, refs, commit_log)) == [
        ("demo",)
    ]

    version = store.version
    assert incremental.load_commits(
        store, refs.union(refs), commit_log.union(commit_log.limit(3))
    ).isEmpty()
    assert store.version == version
    assert collect_sorted(
        incremental.load_commits(store, refs, commit_log, zone="Asia/Tokyo")
    ) == [("demo",)]
    assert collect_sorted(store.read(COMMITS))[0] == (
        "demo",
        "A",
        parse_ts("2023-01-10 18:00"),
        parse_ts("2023-01-21 09:00"),
    )
    assert collect_sorted(store.read(incremental.REPO_LOADS), "reached_commits") == [
        (10,)
    ]
