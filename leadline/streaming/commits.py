"""Streaming jobs that consume commits.

All job state is kept in the store's tables, keyed by repository, rather than in Spark's state store, which cannot be
modified externally. Deleting or renaming a repository in those tables therefore also updates the job's state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    size,
    struct,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from leadline.cluster import estimate_size_bytes, materialize
from leadline.functions.measures import integer_divide
from leadline.functions.ref_names import (
    RELEASE_PATTERN,
    is_branch,
    is_release,
    ref_kind,
)
from leadline.functions.times import to_day, to_month_start
from leadline.operators.joins import join_lookup, prefilter_by_keys
from leadline.reports.delivery import commit_lead_time
from leadline.schemas import COMMIT_KEY, COMMIT_LOG, DATE, BIGINT, TEXT, TIME, Table
from leadline.sources.store import Change, Store
from leadline.streaming.sink import maintain
from leadline.warehouse.loading import record_rejects
from leadline.warehouse.screening import validate_rows

WEEKLY_ACTIVITY = Table.declare(
    "weekly_activity",
    key={"repo_name": TEXT, "week_start": DATE},
    required={"commit_count": BIGINT, "merge_commits": BIGINT, "last_commit": TIME},
)
COMMIT_TIMES = Table.declare(
    "commit_times",
    key={"repo_name": TEXT, "commit_hash": TEXT},
    optional={"author_ts": TIME},
)
DATED_REFS = Table.declare(
    "dated_refs",
    key={"repo_name": TEXT, "ref_name": TEXT},
    required={"ref_kind": TEXT, "commit_hash": TEXT},
    optional={"author_ts": TIME},
)
PENDING_REFS = Table.declare(
    "waiting_refs",
    key={"repo_name": TEXT, "ref_name": TEXT},
    required={"commit_hash": TEXT},
)
MONTHLY_LEAD_TIME = Table.declare(
    "monthly_lead_time",
    key={"repo_name": TEXT, "month_start": DATE},
    required={
        "commit_count": BIGINT,
        "average_lead_time": BIGINT,
        "longest_lead_days": BIGINT,
    },
)

# Exact running totals, from which the truncated averages are computed.
MONTHLY_LEAD_DAYS = Table.declare(
    "monthly_lead_days",
    key={"repo_name": TEXT, "month_start": DATE},
    required={"commit_count": BIGINT, "lead_days": BIGINT, "longest_lead_days": BIGINT},
)


def ingest_commits(
    store: Store,
    commit_log: DataFrame,
    interval: str | None = None,
    table: Table = COMMIT_LOG,
) -> StreamingQuery:
    """Deduplicate and store commits that have an author timestamp, and update the weekly activity totals.

    ``table`` may include extra columns from the stream. Among duplicates in a batch, the row that sorts first is kept.
    """

    def plan_batch(batch: DataFrame, view: Store) -> list[Change]:
        valid, rejected = validate_rows(
            batch, "commit", col("commit_hash"), {"undated": isnull("author_ts")}
        )
        new_rows = materialize(_deduplicate_new_commits(view, table, valid))
        deltas = new_rows.groupBy(
            "repo_name", trunc(to_day("author_ts"), "week").alias("week_start")
        ).agg(
            count("*").alias("commits"),
            count_if(size(array_distinct("parents")) > 1).alias("merges"),
            F.max("author_ts").alias("latest"),
        )
        totals = deltas.join(
            view.read(WEEKLY_ACTIVITY), WEEKLY_ACTIVITY.key, "left"
        ).withColumns(
            {
                "commit_count": col("commits") + coalesce("commit_count", lit(0)),
                "merge_commits": col("merges") + coalesce("merge_commits", lit(0)),
                "last_commit": greatest("latest", "last_commit"),
            }
        )
        return [
            Change("append", table, new_rows),
            Change("upsert", WEEKLY_ACTIVITY, totals),
            record_rejects(view, rejected),
        ]

    return maintain(store, "commit_ingest", commit_log, plan_batch, interval)


def match_refs_to_commits(
    store: Store,
    refs: DataFrame,
    commit_log: DataFrame,
    release_pattern: str = RELEASE_PATTERN,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each branch and release to its commit's timestamp once both have arrived, in either order.

    New refs are matched against all commits received so far. Unmatched refs are buffered in ``PENDING_REFS`` and
    retried as new commits arrive.
    """

    def plan_batch(batch: DataFrame, view: Store) -> list[Change]:
        is_ref = col("ref_name").isNotNull()
        pending = view.read(PENDING_REFS)
        stored_commits = materialize(
            prefilter_by_keys(store.around(batch).read(COMMIT_TIMES), batch, COMMIT_KEY)
        )
        batch_commits = (
            batch.where(~is_ref)
            .groupBy(*COMMIT_KEY)
            .agg(F.max("author_ts").alias("author_ts"))
        )
        new_commits = materialize(
            batch_commits.join(stored_commits, COMMIT_KEY, "left_anti")
        )
        unmatched = (
            view.inserting(DATED_REFS, PENDING_REFS.conform(batch.where(is_ref)))
            .rows.union(pending)
            .distinct()
        )
        known_commits = stored_commits.unionByName(new_commits).withColumn(
            "is_known", lit(True)
        )
        joined = materialize(join_lookup(unmatched, known_commits, COMMIT_KEY, "left"))
        return [
            Change("append", COMMIT_TIMES, new_commits),
            Change(
                "append",
                DATED_REFS,
                joined.where("is_known").withColumn("ref_kind", kind),
            ),
            Change.between(PENDING_REFS, pending, joined.where(isnull("is_known"))),
        ]

    kind = ref_kind(pattern=release_pattern)
    tracked = refs.where(
        (is_branch() | is_release(pattern=release_pattern))
        & col("commit_hash").isNotNull()
    )
    events = COMMIT_TIMES.conform(commit_log).unionByName(
        PENDING_REFS.conform(tracked), allowMissingColumns=True
    )
    return maintain(store, "ref_commit_match", events, plan_batch, interval)


def track_lead_time(
    store: Store, commits: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain released commit counts and lead times per calendar month. Each commit must arrive only once."""
    key = MONTHLY_LEAD_DAYS.key

    def plan_batch(batch: DataFrame, view: Store) -> list[Change]:
        stored = view.read(MONTHLY_LEAD_DAYS).join(
            batch.select(*key).distinct(), key, "left_semi"
        )
        aggs = F.sum("commit_count"), F.sum("lead_days"), F.max("longest_lead_days")
        totals = materialize(
            stored.unionByName(batch)
            .groupBy(*key)
            .agg(*aggs)
            .toDF(*MONTHLY_LEAD_DAYS.columns)
        )
        averages = totals.withColumn(
            "average_lead_time", integer_divide(col("lead_days"), col("commit_count"))
        )
        return [
            Change("upsert", MONTHLY_LEAD_DAYS, totals),
            Change("upsert", MONTHLY_LEAD_TIME, averages),
        ]

    deltas = commit_lead_time(commits).select(
        "repo_name", to_month_start("release_timestamp"), lit(1), *2 * ["lead_days"]
    )
    return maintain(
        store,
        "lead_time",
        deltas.toDF(*MONTHLY_LEAD_DAYS.columns),
        plan_batch,
        interval,
    )


def _deduplicate_new_commits(
    view: Store, table: Table, commits: DataFrame
) -> DataFrame:
    """Return the first row in sort order for each commit not yet in ``table``. Null keys never match stored rows.

    A single aggregation deduplicates the input, applies the table's patches and excludes existing keys, so each side
    is scanned once. A lookup by hash needs an extra pass over ``commits``, so it is only worthwhile when the input is
    much smaller than the table.
    """
    stored_keys = view.key_log(table)
    if 2 * estimate_size_bytes(commits.select(*COMMIT_KEY)) <= estimate_size_bytes(
        stored_keys
    ):
        stored_keys = (
            view.sized_by(WEEKLY_ACTIVITY, "commit_count")
            .around(commits)
            .key_log(table)
        )
    return (
        commits.select(*COMMIT_KEY, struct(*table.values).alias("row"))
        .unionByName(
            prefilter_by_keys(
                stored_keys.dropna(subset=COMMIT_KEY), commits, COMMIT_KEY
            ),
            allowMissingColumns=True,
        )
        .groupBy(*COMMIT_KEY)
        .agg(F.min("row").alias("row"), max_by("_removed", "_patch").alias("_removed"))
        .where(col("row").isNotNull() & coalesce("_removed", lit(True)))
        .select(*COMMIT_KEY, "row.*")
    )
