"""Scan bare Git mirrors into the ``refs`` and ``commit_log`` tables.

Git only lists and reads objects; Spark parses them and traverses the graph, so a large mirror can be
listed and read in parallel. Executors need the ``git`` executable and the mirrors at the same path.
"""

import os
from collections.abc import Callable
from functools import reduce
from typing import Literal

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from leadline.cluster import materialize, get_target_parallelism
from leadline.functions.ref_names import is_tag
from leadline.history.objects import parse_commits
from leadline.history.refs import filter_by_repos, distinct_repo_names
from leadline.history.walks import propagate_commit_labels
from leadline.operators.joins import join_lookup
from leadline.schemas import COMMIT_KEY, COMMIT_LOG, MIRRORS, REFS, TEXT, Table
from leadline.sources import git_cli

# Leading columns of every row read from Git.
MIRROR_SCHEMA = "repo_name string, git_dir string, shard long, is_damaged boolean"

# Commits whose history has been fully read, down to the mirror's shallow ``boundary`` at the time of the scan.
PROCESSED_TIPS = Table.declare(
    "handled_tips",
    key={"repo_name": TEXT, "commit_hash": TEXT},
    required={"boundary": TEXT},
)

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(git_cli)


class MirrorScan:
    """A single scan of the mirrors in ``manifest``, whose ``git_dir`` paths are absolute or relative to ``root``.

    Refs are listed once, before any commit is read, so a concurrent fetch cannot leave a ref without
    its history. ``commits`` selects which commits to read; tagged commits are enough to date the
    releases. If any step encounters a corrupt object, all rows from that mirror are excluded.

    Pass the ``tips`` of an earlier scan as ``handled`` for an incremental scan: only commits not reachable from those
    tips are read, and none from mirrors without a new tip. Filter the manifest to scan a subset of the mirrors.
    """

    def __init__(
        self,
        manifest: DataFrame,
        root: str = "",
        commits: Literal["all", "tagged", "none"] = "all",
        handled: DataFrame | None = None,
    ):
        self._tasks = get_target_parallelism(manifest.sparkSession)
        self._folders = materialize(
            self._check(MIRRORS.conform(manifest), os.path.abspath(root))
        )
        self._opened = self._folders.where(col("problem").isNull()).drop("problem")
        self._refs = self._list_refs()
        step_dfs = [self._refs]
        if commits == "all":
            step_dfs += self._list_commits(handled)
        if commits != "none":
            step_dfs.append(
                self._read(
                    step_dfs[-1] if commits == "all" else self._refs.where(is_tag())
                )
            )
        self._commits = (
            COMMIT_LOG.empty(manifest.sparkSession)
            if commits == "none"
            else step_dfs[-1]
        )
        failures = [df.where("is_damaged").select(*MIRRORS.columns) for df in step_dfs]
        self._damaged = reduce(DataFrame.union, failures).distinct()
        self._all_sound = self._damaged.isEmpty()

    def found(self) -> DataFrame:
        """Return the mirrors that Git can read, including empty ones."""
        return self._sound(MIRRORS.conform(self._opened))

    def missing(self) -> DataFrame:
        """Return the missing, unreadable and corrupt mirrors as rows for the rejects table.

        Git startup dominates the cost of a small mirror, so only failed mirrors are probed to classify the failure.
        """
        failed_mirrors = self._folders.where(col("problem").isNotNull())
        if not self._all_sound:
            failed_mirrors = failed_mirrors.union(
                self._check(self._damaged, "", ask_git=True).fillna(
                    {"problem": "damaged"}
                )
            )
        return failed_mirrors.select(
            "repo_name",
            lit("mirror").alias("item_kind"),
            col("git_dir").alias("item_name"),
            col("problem").alias("reason"),
        )

    def refs(self) -> DataFrame:
        """Return every ref under ``refs/``. ``commit_hash`` is null if the ref does not resolve to a commit."""
        return self._sound(REFS.conform(self._refs))

    def commits(self) -> DataFrame:
        """Return the requested commits from mirrors that have refs. May include dangling commits and duplicates."""
        return self._sound(COMMIT_LOG.conform(self._commits))

    def commit_log(self) -> DataFrame:
        """Return the scanned commits that are reachable from a ref, deduplicated."""
        tips = self.refs().select(*COMMIT_KEY, lit(True).alias("label"))
        return COMMIT_LOG.conform(
            propagate_commit_labels(self.commits(), tips).where("label")
        )

    def tips(self) -> DataFrame:
        """Return the commits that refs point to, in the ``PROCESSED_TIPS`` schema."""
        return self._sound(PROCESSED_TIPS.conform(self._tips()))

    def _check(self, mirrors: DataFrame, root: str, **options: bool) -> DataFrame:
        return self._spread(mirrors).mapInArrow(
            lambda batches: git_cli.validate_mirror_dirs(batches, root, **options),
            "repo_name string, git_dir string, problem string, boundary string, ref_shares long",
        )

    def _tips(self) -> DataFrame:
        return join_lookup(
            self._refs.select(*COMMIT_KEY).dropna().distinct(),
            self._opened,
            ["repo_name"],
        )

    def _list_refs(self) -> DataFrame:
        """List each mirror's refs in one task, then peel them in parallel, since reading objects dominates the cost."""
        listed_refs = self._spread(self._opened).mapInArrow(
            git_cli.list_refs, _build_schema(*git_cli.LISTED_COLUMNS)
        )
        partitioned_refs = self._spread(listed_refs, "share").sortWithinPartitions(
            "git_dir"
        )
        return self._list(partitioned_refs, git_cli.peel_refs, *git_cli.PEELED_COLUMNS)

    def _list_commits(self, handled: DataFrame | None) -> list[DataFrame]:
        """Return the input splits of the mirrors that need a full scan, followed by the IDs of all commits to read.

        For previously scanned mirrors, Git traverses history from the new tips, since it can stop at processed ones.
        """
        full_scan_mirrors = (
            self._refs.where(~col("is_damaged")).select(*MIRRORS.columns).distinct()
        )
        incremental_dfs = []
        if handled is not None:
            processed_tips = materialize(
                join_lookup(handled, self._opened, ["repo_name", "boundary"])
            )
            known_repos = distinct_repo_names(processed_tips)
            full_scan_mirrors = join_lookup(
                full_scan_mirrors, known_repos, ["repo_name"], "left_anti"
            )
            new_tips = materialize(
                filter_by_repos(self._tips(), known_repos).join(
                    processed_tips, COMMIT_KEY, "left_anti"
                )
            )
            exclusions = filter_by_repos(
                processed_tips, distinct_repo_names(new_tips)
            ).withColumn("commit_hash", concat(lit("^"), "commit_hash"))
            revisions = new_tips.unionByName(exclusions).withColumnRenamed(
                "commit_hash", "revision"
            )
            revisions_by_mirror = self._spread(revisions).sortWithinPartitions(
                "repo_name"
            )
            incremental_dfs.append(
                self._list(revisions_by_mirror, git_cli.list_new_commits, "commit_hash")
            )
        splits = self._list(
            self._spread(full_scan_mirrors), git_cli.list_pieces, *git_cli.PIECE_COLUMNS
        )
        partitioned_splits = self._spread(splits.dropna(), *git_cli.PIECE_COLUMNS)
        return [
            splits,
            reduce(
                DataFrame.union,
                incremental_dfs,
                self._list(partitioned_splits, git_cli.list_commits, "commit_hash"),
            ),
        ]

    def _sound(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._all_sound
            else join_lookup(
                df, distinct_repo_names(self._damaged), ["repo_name"], "left_anti"
            )
        )

    def _spread(self, mirrors: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition explicitly: a manifest is tiny relative to its workload, so Spark would otherwise use one task."""
        return mirrors.repartition(self._tasks, "repo_name", *partition_cols)

    def _list(self, mirrors: DataFrame, map_func: Callable, *columns: str) -> DataFrame:
        return materialize(mirrors.mapInArrow(map_func, _build_schema(*columns)))

    def _read(self, commit_ids: DataFrame) -> DataFrame:
        """Read and parse the given commits.

        ``commit_ids`` must be materialized: recomputing it after a lost task could assign IDs to different shards.
        """
        partitioned_ids = commit_ids.dropna(subset="commit_hash").repartition(
            self._tasks, "git_dir", "shard"
        )
        sorted_ids = partitioned_ids.sortWithinPartitions("git_dir", "shard").select(
            *MIRRORS.columns, "commit_hash"
        )
        objects = sorted_ids.mapInArrow(
            git_cli.read_headers, f"{MIRROR_SCHEMA}, object_id string, body string"
        )
        return materialize(parse_commits(objects, "git_dir", "is_damaged"))


def _build_schema(*columns: str) -> str:
    return ", ".join([MIRROR_SCHEMA, *[f"{column} string" for column in columns]])
