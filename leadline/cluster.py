"""Cluster utilities: session setup, a shared checkpoint directory and durable intermediate results."""

import uuid
import warnings
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from leadline.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Hashes dominate table size. They have no repeated sequences for Snappy to compress, but zstd halves hex text.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("leadline").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(
        SHUFFLE_PARTITIONS_SETTING
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, sc.defaultParallelism)
    return spark


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Return the size estimate if ``rows`` comes from a single file scan, else 0, as other estimates are unreliable."""
    is_scan = (
        rows._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
        and len(rows._jdf.inputFiles())
    )
    return estimate_size_bytes(rows) if is_scan else 0


def is_simple_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a plain scan, with no transformations worth materializing."""
    return rows._jdf.queryExecution().optimizedPlan().children().isEmpty()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint directory, then to a subdirectory of the session's SQL warehouse.
    """
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return configured_dir
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/leadline-scratch"
    if (
        folder.startswith(("file:", "/"))
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        warnings.warn(
            f"Set {CHECKPOINT_SETTING}: {folder} only works if every executor mounts it",
            stacklevel=2,
        )
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{_temp_dir.get() or get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and read it back, so the result survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics.
    A checkpoint retains its plan's size estimate, which iterative self-joins keep squaring until planning stalls.
    The data is read back with ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**COMPRESSION if "commit_hash" in rows.columns else {}).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this block on exit. Results must be saved elsewhere before then."""
    with SharedPath(spark, get_checkpoint_dir(spark)).temporary_folder() as folder:
        token = _temp_dir.set(str(folder))
        try:
            yield
        finally:
            _temp_dir.reset(token)


def run_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``stages`` in order, materializing each stage's output as the input to the next.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    spark, previous_dir = rows.sparkSession, None
    base_dir = SharedPath(spark, new_scratch_path(spark, "stages"))
    for stage in stages:
        output_dir = base_dir.new_folder("result")
        with temporary_steps(spark):
            result = stage(rows)
            result.write.parquet(str(output_dir.path))
        if previous_dir is not None:
            previous_dir.remove()
        rows = spark.read.schema(result.schema).parquet(str(output_dir.path))
        previous_dir = output_dir
    return rows


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it finishes instead of waiting for garbage collection.

    If every step of a job is materialized, peak disk usage is that of the largest step rather than the sum of all.
    """
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


def run_concurrently(spark: SparkSession, action: Callable, items: Collection) -> list:
    """Apply ``action`` to a small number of items, one thread each, so that their Spark jobs run concurrently."""
    with running(spark, action, items) as futures:
        return [future.result() for future in futures]


@contextmanager
def running(
    spark: SparkSession, action: Callable, items: Collection
) -> Iterator[list[Future]]:
    """Like ``run_concurrently``, but yield the futures without blocking and wait for all of them on exit."""
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        yield [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
