"""Incrementally maintain the two aggregate tables behind all published reports.

Until a table is rewritten, the store keeps its first directory and only adds or compacts later ones. Every row changed
since the last publication therefore has its key in a new directory. Its old version is subtracted from the totals and
its new version is added, whether the change came from a load, a stream, a delete or a rename. After a rewrite, or if
the directories used by the last publication have expired, the totals are fully recomputed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from leadline.cluster import materialize, run_concurrently
from leadline.functions.measures import is_released, lead_days
from leadline.functions.times import to_month_start
from leadline.operators.joins import join_lookup, prefilter_by_keys, with_keys
from leadline.schemas import (
    BRANCHES,
    COMMIT_KEY,
    COMMITS,
    DATE,
    EARLIEST_TIME,
    BOOLEAN,
    BIGINT,
    TEXT,
    Table,
)
from leadline.sources.files import SharedPath
from leadline.sources.layout import TableFolders, read_latest_patches, read_rows
from leadline.sources.scope import RepoScope
from leadline.sources.store import Change, Store
from leadline.warehouse.incremental import with_repo_sizes

# Commit totals by release month. A repository's unreleased commits share one row with a placeholder month.
MONTHLY_TOTALS = Table.declare(
    "monthly_totals",
    key={"repo_name": TEXT, "is_released": BOOLEAN, "month_start": DATE},
    required={"commit_count": BIGINT, "lead_days": BIGINT},
)
TIP_TOTALS = Table.declare(
    "tip_totals",
    key={"repo_name": TEXT, "snapshot_id": BIGINT},
    required={"active_branch_count": BIGINT, "inactive_branch_count": BIGINT},
)

_SOURCE_TABLES = (BRANCHES, COMMITS)


def fresh_totals(warehouse: Store) -> dict[Table, DataFrame]:
    """Compute both aggregate tables from scratch, using one branch join and one commit aggregation."""
    branches, commits = (
        df.withColumn("sign", lit(1)) for df in warehouse.read_all(*_SOURCE_TABLES)
    )
    return {
        MONTHLY_TOTALS: _aggregate_monthly_totals(commits),
        TIP_TOTALS: _tips(_aggregate_tip_totals(branches, commits.drop("sign"))),
    }


def refresh_totals(warehouse: Store, totals: Store) -> dict[Table, DataFrame]:
    """Update the aggregate tables in ``totals`` to match the current ``warehouse`` and return them."""
    current = {table: warehouse.folders(table) for table in _SOURCE_TABLES}
    previous = {
        table: TableFolders(*map(tuple, totals.progress.get(table.name, ())))
        for table in _SOURCE_TABLES
    }
    progress = {table.name: folders[:2] for table, folders in current.items()}
    if not all(
        _can_update_incrementally(warehouse, table, previous[table])
        for table in _SOURCE_TABLES
    ):
        totals.commit(
            [
                Change("replace", table, df)
                for table, df in fresh_totals(warehouse).items()
            ],
            progress,
        )
    elif any(current[table][:2] != previous[table][:2] for table in _SOURCE_TABLES):
        deltas = _compute_deltas(with_repo_sizes(warehouse), previous)
        totals.commit(
            run_concurrently(
                totals.spark, lambda item: _apply_deltas(totals, *item), deltas.items()
            ),
            progress,
        )
    return {table: totals.read(table) for table in (MONTHLY_TOTALS, TIP_TOTALS)}


def _can_update_incrementally(
    warehouse: Store, table: Table, previous: TableFolders
) -> bool:
    current = warehouse.folders(table)
    if not (
        warehouse.manages(table)
        and previous.base
        and current.base[:1] == previous.base[:1]
    ):
        return False
    return all(
        SharedPath(warehouse.spark, path).exists()
        for path in _diff_folders(previous, current)
    )


def _diff_folders(left: TableFolders, right: TableFolders) -> tuple[str, ...]:
    return tuple(sorted({*left.base, *left.patches} - {*right.base, *right.patches}))


def _compute_deltas(
    warehouse: Store, previous: dict[Table, TableFolders]
) -> dict[Table, DataFrame]:
    """Compute the deltas for both aggregate tables.

    Changed branch rows are joined to the current commits, and changed commits to the previous branch rows.
    """
    spark = warehouse.spark
    branches, commits = run_concurrently(
        spark,
        lambda table: _read_signed_changes(warehouse, table, previous[table]),
        _SOURCE_TABLES,
    )
    tips = prefilter_by_keys(
        warehouse.around(branches).read(COMMITS), branches, COMMIT_KEY
    )
    previous_branches = read_rows(
        spark, BRANCHES, previous[BRANCHES], RepoScope(commits)
    )
    changed_tips = prefilter_by_keys(commits, previous_branches, COMMIT_KEY)
    tip_states = _aggregate_tip_totals(branches, tips).unionByName(
        _aggregate_tip_totals(previous_branches, changed_tips)
    )
    return {
        MONTHLY_TOTALS: _aggregate_monthly_totals(commits),
        TIP_TOTALS: _tips(tip_states),
    }


def _read_signed_changes(
    warehouse: Store, table: Table, previous: TableFolders
) -> DataFrame:
    """Return the rows whose keys were written since ``previous``, with ``sign`` -1 for old versions and 1 for new.

    Unless a compaction has run since, the new directories contain only new row versions, and appended rows have no
    old version to retract.
    """
    spark = warehouse.spark
    current = warehouse.folders(table)
    written = read_rows(spark, table, TableFolders(_diff_folders(current, previous)))
    if not (_diff_folders(previous, current) or current.patches):
        return written.withColumn("sign", lit(1))
    scope = warehouse.around(written, table.key[1]).scope

    def read_version(folders: TableFolders, sign: int) -> DataFrame:
        return with_keys(
            read_rows(spark, table, folders, scope), written, table.key
        ).withColumn("sign", lit(sign))

    if _diff_folders(previous, current) or current.base != previous.base:
        return materialize(
            read_version(previous, -1).unionByName(read_version(current, 1))
        )
    patch = read_latest_patches(
        spark, table, current._replace(patches=current.patches[len(previous.patches) :])
    )
    upserted = patch.where(~col("_removed")).select(
        *table.columns, lit(1).alias("sign")
    )
    return materialize(read_version(previous, -1)).unionByName(upserted)


def _aggregate_tip_totals(branches: DataFrame, commits: DataFrame) -> DataFrame:
    """Join each branch row to the release status of its tip. Exactly one input must have a ``sign`` column."""
    release_states = commits.withColumn("is_released", is_released()).drop(
        *COMMITS.values
    )
    return join_lookup(branches.drop("branch_name"), release_states, COMMIT_KEY)


def _tips(tip_states: DataFrame) -> DataFrame:
    released = col("is_released").cast("int")
    return (
        tip_states.groupBy(*TIP_TOTALS.key)
        .agg(_signed_sum(released), _signed_sum(1 - released))
        .toDF(*TIP_TOTALS.columns)
    )


def _aggregate_monthly_totals(commits: DataFrame) -> DataFrame:
    month = coalesce(to_month_start("release_timestamp"), lit(EARLIEST_TIME.date()))
    totals = commits.groupBy("repo_name", is_released(), month).agg(
        _signed_sum(lit(1)), _signed_sum(lead_days())
    )
    return totals.toDF(*MONTHLY_TOTALS.columns)


def _signed_sum(amount: Column) -> Column:
    return coalesce(F.sum(col("sign") * amount), lit(0))


def _apply_deltas(totals: Store, table: Table, deltas: DataFrame) -> Change:
    """Build an upsert that adds ``deltas`` to the stored totals and deletes rows whose values all become zero."""
    deltas = materialize(deltas)
    stored = (
        totals.within(RepoScope(deltas))
        .read(table)
        .join(deltas, table.key, "left_semi")
    )
    sums = (
        stored.unionByName(deltas)
        .groupBy(*table.key)
        .sum(*table.values)
        .toDF(*table.columns)
    )
    is_all_zero = greatest(*map(F.abs, table.values)) == 0
    return Change(
        "upsert", table, sums.where(~is_all_zero), removed=sums.where(is_all_zero)
    )
