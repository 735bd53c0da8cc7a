"""Tests for history queries on the demo commit graph, with hand-computed expected results."""

from pyspark.sql.functions import col

from leadline.history import attribution, forks, refs, releases, walks
from leadline.schemas import COMMIT_LOG
from tests import demo
from tests.helpers import parse_ts, make_df, collect_sorted


def commits_by_root(df) -> dict[str, str]:
    """Map each root ref's short name to its sorted, concatenated commit hashes."""
    by_root = {}
    for commit, root in collect_sorted(df, "commit_hash", "root_name"):
        short_name = root.split("/", 2)[2]
        by_root[short_name] = by_root.get(short_name, "") + commit
    return by_root


def hashes(df) -> str:
    return "".join(commit for (commit,) in collect_sorted(df, "commit_hash"))


def test_attribution_ranks_releases_before_branches_and_oldest_first(spark):
    ranks = collect_sorted(
        refs.rank_root_refs(*demo.history(spark)), "root_rank", "root_name"
    )
    assert ranks == list(enumerate(demo.TIPS, 1))[:7]
    assert commits_by_root(attribution.attribute_commits(*demo.history(spark))) == {
        "app@1.0": "AB",
        "app@1.1": "CDE",
        "app@1.2": "FG",
        "main": "H",
        "feature/open": "IJ",
    }


def test_roots_without_attributed_commits_have_zero_count(spark):
    counts = dict(
        collect_sorted(
            attribution.count_commits_per_root(*demo.history(spark)),
            "root_name",
            "commit_count",
        )
    )
    assert counts == dict(zip(demo.TIPS, [2, 3, 0, 2, 0, 2, 1]))


def test_ancestor_release_commits_are_attributed_to_backdated_release(spark):
    history = demo.history(spark, {"refs/tags/app@1": "F", "refs/tags/app@2": "G"})
    assert commits_by_root(attribution.attribute_commits(*history)) == {
        "app@2": "ABCDEFG"
    }
    assert collect_sorted(
        releases.release_lineage(*history).drop("repo_name", "release_ts")
    ) == [
        ("refs/tags/app@1", None, None, None),
        ("refs/tags/app@2", "refs/tags/app@1", 1, True),
    ]


def test_undated_commits_propagate_attribution_but_are_not_released_by_their_own_tag(
    spark,
):
    tips = {
        "refs/tags/undated@1": "B",
        "refs/tags/tree@1": None,
        "refs/tags/lost@1": "Z",
        "refs/tags/app@1": "C",
    }
    history = demo.history(spark, tips, demo.COMMITS | {"B": (None, "AZ")})
    assert commits_by_root(attribution.released_commits(*history)) == {"app@1": "AC"}


def test_upstream_tags_do_not_release_fork_commits(spark):
    unreleased = attribution.unreleased_commits(*demo.make_history_with_fork(spark))
    assert collect_sorted(unreleased.groupBy("repo_name").count()) == [
        ("demo", 3),
        ("fork", 10),
    ]


def test_release_pattern_is_configurable(spark):
    released = attribution.released_commits(
        *demo.history(spark), release_pattern=r".*-rc\d"
    )
    assert commits_by_root(released) == {"app@1.2-rc1": "ABCDEK"}


def test_ancestors_ranges_and_unreachable_commits(spark):
    history = demo.history(spark)
    ref_name = col("ref_name")
    assert hashes(walks.commit_ancestors(*history, "refs/tags/app@1.1")) == "ABCDE"
    assert (
        hashes(
            walks.commit_range(
                *history, ref_name == "refs/heads/main", ref_name == "refs/tags/app@1.1"
            )
        )
        == "FGH"
    )
    assert collect_sorted(
        walks.unreachable_commits(*history), "commit_hash", "held_by_other_ref"
    ) == [("K", True)]


def test_shared_commits_are_counted_per_package(spark):
    package_stats = releases.package_attribution(*demo.history(spark))
    assert collect_sorted(
        package_stats, "release_name", "commit_count", "average_lead_time"
    ) == [
        ("refs/tags/app@1.0", 2, 5),
        ("refs/tags/app@1.1", 3, 3),
        ("refs/tags/app@1.2", 2, -1),
        ("refs/tags/lib@2.0", 5, (360 + 350 + 6 + 3) // 5),
    ]


def test_fork_overlap_emits_each_pair_once_across_tiles(spark):
    names = [f"fork{i:02}" for i in range(12)]
    rows = [
        (name, "root", parse_ts(f"2024-01-{day:02}"), [])
        for day, name in enumerate(names, 1)
    ]
    overlap = forks.compute_fork_overlap(
        make_df(spark, COMMIT_LOG, rows + rows), repos_per_tile=3
    )
    assert collect_sorted(overlap) == [
        (a, b, 1, 0, 0, author_ts)
        for a in names
        for b, _, author_ts, _ in rows
        if a < b
    ]
