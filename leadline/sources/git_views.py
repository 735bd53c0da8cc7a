"""Expose Git mirrors as lazy DataFrames for ad hoc queries that do not need a warehouse.

Git is invoked from UDTFs in lateral joins. Unlike ``mapInArrow``, these let Spark push any predicate on ``repo_name``
down to the manifest, so a query opens only the matching mirrors. Each stage emits shards of bounded size, which are
repartitioned to spread a large mirror across many tasks. A task buffers the results for
``spark.sql.execution.python.udf.maxRecordsPerBatch`` mirrors, pieces or shards at a time; lower it for huge packfiles.

Every query re-reads the mirrors. A missing mirror yields no rows, and a corrupt one fails any query that reads the
corrupt data. Exports need a consistent snapshot of refs and commits and must tolerate corruption, so they use
``MirrorScan`` instead.
"""

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    inline,
    lit,
    struct,
    udtf,
    when,
)

from leadline.cluster import get_target_parallelism
from leadline.history.objects import parse_commits
from leadline.schemas import COMMIT_LOG, MIRRORS, REFS
from leadline.sources import git_cli

cloudpickle.register_pickle_by_value(git_cli)


def mirror_refs(manifest: DataFrame, root: str = "") -> DataFrame:
    """Return all refs of the mirrors in ``manifest``. One task lists a mirror's refs; many resolve them to commits."""
    mirrors_df = _opened(manifest, root).withColumn("ref_shares", lit(1))
    refs_df = _run_git_task(mirrors_df, git_cli.list_refs, ["ref_name", "object_id"])
    return REFS.conform(
        _explode_shards(
            _run_git_task(refs_df, git_cli.peel_refs, git_cli.PEELED_COLUMNS)
        )
    )


def mirror_commits(manifest: DataFrame, root: str = "") -> DataFrame:
    """Return the distinct commits of the mirrors in ``manifest``, including those unreachable from any ref."""
    pieces_df = _explode_shards(
        _run_git_task(
            _opened(manifest, root), git_cli.list_pieces, git_cli.PIECE_COLUMNS
        )
    )
    hashes_df = _run_git_task(pieces_df, git_cli.list_commits, ["commit_hash"])
    objects_df = _explode_shards(
        _run_git_task(hashes_df, git_cli.read_headers, ["object_id", "body"])
    )
    return COMMIT_LOG.conform(parse_commits(objects_df)).distinct()


def _opened(manifest: DataFrame, root: str) -> DataFrame:
    """Return the mirrors whose directories exist, with absolute paths."""

    def validate_mirrors(mirrors: git_cli.Batches) -> git_cli.Batches:
        for batch in git_cli.validate_mirror_dirs(mirrors, "", ask_git=True):
            if batch["problem"].to_pylist() != ["missing_directory"]:
                yield batch.append_column("is_damaged", batch["problem"].is_valid())

    git_dir = col("git_dir")
    absolute_dir = concat(lit(os.path.join(os.path.abspath(root), "")), git_dir)
    resolved_df = manifest.withColumn(
        "git_dir", when(git_dir.startswith("/"), git_dir).otherwise(absolute_dir)
    )
    return _run_git_task(
        MIRRORS.conform(resolved_df), validate_mirrors, ["problem"]
    ).drop("problem")


def _run_git_task(
    shards_df: DataFrame, task: Callable, columns: list[str]
) -> DataFrame:
    """Run ``task`` and return one row per output shard, with ``columns`` as arrays. The input may also have arrays."""

    class GitTaskUDTF:
        def eval(self, shard: Row) -> Iterator[list]:
            num_rows = max(
                (len(value) for value in shard if isinstance(value, list)), default=1
            )
            arrays = [
                value if isinstance(value, list) else [value] * num_rows
                for value in shard
            ]
            for batch in task([pa.record_batch(dict(zip(shard.asDict(), arrays)))]):
                if batch["is_damaged"].true_count:
                    raise OSError(
                        f"The mirror of {shard.repo_name} is damaged: {shard.git_dir}"
                    )
                yield [batch[name].to_pylist() for name in columns]

    # Filter pushdown requires a deterministic UDTF. With Arrow, PySpark 4.1.2 reports healthy mirrors as damaged.
    schema = ", ".join(f"{name} array<string>" for name in columns)
    git_udtf = udtf(GitTaskUDTF, returnType=schema, useArrow=False).asDeterministic()
    packed_df = shards_df.select(*MIRRORS.columns, struct("*").alias("shard"))
    repartitioned_df = packed_df.repartition(
        get_target_parallelism(shards_df.sparkSession), "shard"
    )
    return repartitioned_df.lateralJoin(git_udtf(col("shard").outer())).drop("shard")


def _explode_shards(shards_df: DataFrame) -> DataFrame:
    """Explode shards into rows. A generator over a plain column uses codegen and copies no arrays into its output."""
    zipped = arrays_zip(*shards_df.drop(*MIRRORS.columns).columns).alias("shard")
    return shards_df.select(*MIRRORS.columns, zipped).select(
        *MIRRORS.columns, inline("shard")
    )
